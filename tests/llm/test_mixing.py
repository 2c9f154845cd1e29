import pytest
from pyspark.sql import functions as F

from shopstream.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, size string"


def words(n):
    return " ".join(["w"] * n)


def targets(sizes, budget, weights=(5, 2, 1), most=2):
    """Share by weight again and again, capping what overflows."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, budget * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def test_time_of_share_inverts_the_integral(spark):
    for curve in (mixing.RISING, mixing.LEVEL, mixing.FALLING, (0.0, 1.0), (1.0, 0.0, 2.0)):
        times = spark.range(0, 1001).select(mixing.time_of_share(F.col("id") / 1000, curve).alias("t")).toPandas()["t"]
        steps, step = 20_000, 1 / (len(curve) - 1)

        def height(t):
            i = min(int(t / step), len(curve) - 2)
            return curve[i] + (curve[i + 1] - curve[i]) * (t / step - i)

        area = [0.0]
        for i in range(steps):
            area.append(area[-1] + height((i + 0.5) / steps) / steps)
        for share in (0, 10, 333, 500, 900, 1000):
            assert area[round(times[share] * steps)] / area[-1] == pytest.approx(share / 1000, abs=1e-3)
        assert (times.diff().dropna() >= 0).all()


def test_targets_takes_and_positions(spark):
    rows = [(i, words(1 + i * 7 % 40), f"s{i % 5}", "clash") for i in range(400)]
    rows += [(1000 + i, words(5), None, None) for i in range(30)] + [(None, None, "s1", None), (5, "", "s2", None), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix_sources(docs).select("row.*", "*").drop("row")
    found = found.toDF("doc_id", "text", "source", "given_size", "size", "source_size", "target", "taken", "positions").toPandas()
    assert len(found) == len(rows)
    sizes = found.fillna({"source": "none"}).groupby("source")["size"].sum()
    wanted = targets({None if s == "none" else s: int(n) for s, n in sizes.items()}, 1.5)
    for source, group in found.fillna({"source": "none"}).groupby("source"):
        target = wanted[None if source == "none" else source]
        assert group["target"].iloc[0] == pytest.approx(target)
        assert abs(group["taken"].sum() - target) <= 20
        assert (group["taken"] <= 2 * group["size"]).all()
    assert all(0 <= p <= 1 for ps in found["positions"] for p in ps)
    again = mixing.mix_sources(docs.repartition(7)).select("row.doc_id", "taken").toPandas()
    assert sorted(map(str, again.to_numpy())) == sorted(map(str, found[["doc_id", "taken"]].to_numpy()))


def test_stream_keeps_the_columns_and_repeats_documents(spark):
    docs = spark.createDataFrame([(i, words(10), f"s{i % 3}", "x") for i in range(90)], SCHEMA)
    stream = mixing.training_stream(docs)
    assert stream.columns == docs.columns
    assert stream.count() == 135


def test_tables_without_words_or_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "a", None)], SCHEMA)
    assert [r.taken for r in mixing.mix_sources(docs).collect()] == [0, 0]
    assert mixing.mix_sources(docs.limit(0)).count() == 0
