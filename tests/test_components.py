"""Connected components of link tables."""

from stockroom.functions import components


def groups(spark, links):
    df = spark.createDataFrame(links, "x long, y long")
    return {r.id: r.component for r in components.connected_components(df, "x", "y").collect()}


def test_odd_links(spark):
    assert groups(spark, []) == {}
    assert groups(spark, [(1, 1), (None, 2)]) == {}
    assert groups(spark, [(5, 3), (3, 5), (5, 9), (8, 7), (7, 7)]) == {3: 3, 5: 3, 9: 3, 7: 7, 8: 7}


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    n, rounds = 1000, []
    ids = [i // 2 if i < n else None for i in range(n)]
    # IDs rise from both ends of the chain towards its middle.
    ids = list(range(0, n, 2)) + list(range(n - 1, 0, -2))
    summary = components._summary
    monkeypatch.setattr(components, "_summary", lambda links: rounds.append(1) or summary(links))
    got = groups(spark, list(zip(ids, ids[1:])))
    assert got == dict.fromkeys(range(n), 0)
    assert len(rounds) <= 16
