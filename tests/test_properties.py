"""Properties of the fill and the merge over generated small frames."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import cleanse, merge

T0 = dt.datetime(2026, 1, 1)
SCHEMA = "k int, v string, n int"

rows_strategy = st.lists(
    st.tuples(st.integers(0, 6), st.one_of(st.none(), st.sampled_from(["", "a", "b", " c"])),
              st.one_of(st.none(), st.integers(-3, 3))),
    max_size=12,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=rows_strategy)
def test_fill_keeps_rows_and_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = cleanse.fill_nulls(df)
    assert [(f.name, f.dataType) for f in once.schema] == [(f.name, f.dataType) for f in df.schema]
    assert sorted(once.collect()) == sorted(cleanse.fill_nulls(once).collect())
    assert once.count() == len(rows)
    assert once.where(F.col("v").isNull() | F.col("n").isNull()).count() == 0


@SETTINGS
@given(first=rows_strategy, second=rows_strategy)
def test_merge_properties(spark, first, second):
    one = spark.createDataFrame(first, SCHEMA).withColumn("ts", F.lit(T0))
    two = spark.createDataFrame(second, SCHEMA).withColumn("ts", F.lit(T0 + dt.timedelta(days=1)))
    base = merge.merge_batches(None, one, ["k"], load_ts="ts", order_by=["n"], user="etl")
    merged = merge.merge_batches(base, two, ["k"], load_ts="ts", order_by=["n"], user="etl")
    again = merge.merge_batches(merged, two, ["k"], load_ts="ts", order_by=["n"], user="etl")
    # Merging the same batch twice equals merging it once.
    assert sorted(merged.collect()) == sorted(again.collect())
    # The merged keys are the union of both sides.
    assert {r["k"] for r in merged.collect()} == {r[0] for r in first} | {r[0] for r in second}
    # created_* of keys already loaded never changes.
    before = {r["k"]: r["created_date"] for r in base.collect()}
    after = {r["k"]: r["created_date"] for r in merged.collect()}
    assert all(after[k] == v for k, v in before.items())
