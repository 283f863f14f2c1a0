import math
import random
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tablework.operators.aggregators import Aggregator, GreatestBy, MeanOf, aggregate_records
from tablework.plans import spend
from tests.oracle import assert_same_rows


class Words(Aggregator[set]):
    """The different words of a column, sorted."""

    result = ArrayType(StringType())

    def zero(self):
        return set()

    def reduce(self, buffer, record):
        return buffer | set((record.text or "").split())

    def merge(self, left, right):
        return left | right

    def finish(self, buffer):
        return sorted(buffer)


BEST = GreatestBy(2, "x", "n", ArrayType(StructType([StructField("x", LongType()), StructField("n", LongType())])))


@pytest.mark.parametrize("spread,most_keys", [(8, 50_000), (1, 50_000), (3, 1)])
def test_any_buffer_in_any_rounds(spark, spread, most_keys):
    rng = random.Random(1)
    keys = [None, 1.5, float("nan"), 2.0]
    rows = [(rng.choice(keys), rng.choice([None, 1, 2, 9]), n, rng.choice([None, "", "a b", "b c", "d"])) for n in range(400)]
    df = spark.createDataFrame(rows, "k double, x long, n long, text string").repartition(9)
    same = lambda k: "nan" if k is not None and math.isnan(k) else k
    by_key = {same(k): [r for r in rows if same(r[0]) == same(k)] for k in keys}

    def found(aggregator):
        result = aggregate_records(df, ["k"], aggregator, spread=spread, most_keys=most_keys).collect()
        assert len(result) == len(by_key)
        return {same(r.k): r.value for r in result}

    for k, value in found(MeanOf("x")).items():
        seen = [r[1] for r in by_key[k] if r[1] is not None]
        assert math.isclose(value, sum(seen) / len(seen))
    assert found(Words()) == {k: sorted({w for r in part for w in (r[3] or "").split()}) for k, part in by_key.items()}
    for k, value in found(BEST).items():
        ranked = sorted((-r[1], r[2]) for r in by_key[k] if r[1] is not None)[:2]
        assert [(-v.x, v.n) for v in value] == ranked


def test_partial_results_merge_in_any_order():
    rng = random.Random(2)
    records = [SimpleNamespace(amount=rng.choice([None, 0.1, 2.675, -3.0, 1e6])) for _ in range(50)]
    total = spend.MoneyTotal()
    expected = sum(Decimal(repr(r.amount)).quantize(Decimal("0.01"), "ROUND_HALF_UP") for r in records if r.amount is not None)
    for _ in range(20):
        parts = [total.zero() for _ in range(rng.randint(1, 9))]
        for record in records:
            at = rng.randrange(len(parts))
            parts[at] = total.reduce(parts[at], record)
        while len(parts) > 1:
            rng.shuffle(parts)
            parts.append(total.merge(parts.pop(), parts.pop()))
        assert total.finish(parts[0]) == expected


def test_whole_tables_and_empty_ones(spark):
    df = spark.range(10).selectExpr("id AS n", "id AS x")
    assert [r.value for r in aggregate_records(df, [], MeanOf("x")).collect()] == [4.5]
    assert aggregate_records(df.limit(0), ["n"], MeanOf("x")).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_top_items_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(spend.top_items_by_customer_job(spark, base), base, spend.TOP_ITEMS_BY_CUSTOMER_SQL)
