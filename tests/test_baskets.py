"""Items bought together, with and without users who buy very much."""

import pytest

from tests.conftest import assert_same_as_sql
from tidemark.operators.baskets import bought_with
from tidemark.plans import behaviour


@pytest.fixture(params=["sf_dir", "odd_dir"])
def table_dir(request):
    return request.getfixturevalue(request.param)


def test_bought_together(spark, table_dir):
    assert_same_as_sql(behaviour.bought_together(spark, table_dir), table_dir, behaviour.BOUGHT_TOGETHER_SQL)


@pytest.mark.parametrize("many", [0, 2, 5])
def test_users_with_many_items_count_in_full(spark, odd_dir, many):
    bought = spark.read.parquet(f"{odd_dir}/behavior_log.parquet").where("behavior = 'buy'")
    assert_same_as_sql(bought_with(bought, "user_id", "item_id", many=many), odd_dir, behaviour.BOUGHT_TOGETHER_SQL)
