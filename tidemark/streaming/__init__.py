"""Structured Streaming forms of the jobs, with checkpointed state.

Each job reads its table folder as a file stream, keeps its state in the
checkpoint folder, and delivers results to a table, so that a restart with
the same run id resumes where it stopped without repeating or losing output.
"""
