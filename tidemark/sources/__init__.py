"""Readers and writers for the job families' raw inputs and outputs."""
