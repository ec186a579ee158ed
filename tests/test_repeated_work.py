"""Jobs over large tables: inputs are read once, and rows don't pass through the driver in every round."""

from blockwatch.llm import near_copies
from blockwatch.operators import clusters
from blockwatch.operators.arrest_model import arrest_probabilities


def test_arrest_model_reads_the_incidents_once(spark):
    rows = spark.range(400).selectExpr(
        "id AS incident_id", "TIMESTAMP_NTZ '2024-06-01 12:00:00' + make_interval(0, 0, 0, CAST(id AS INT)) AS date", "id % 3 = 0 AS arrest",
        "id % 2 = 0 AS domestic", "'THEFT' AS primary_type", "CAST(id % 3 AS STRING) AS description", "'STREET' AS location_description",
        "CAST(id % 5 AS INT) AS beat", "CAST(NULL AS INT) AS community_area",
    )
    found = arrest_probabilities(rows)
    assert "Range" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 400 - 214


def test_rounds_of_labels_are_not_broadcast(spark, monkeypatch):
    plans, write = [], clusters.materialize

    def record(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(clusters, "materialize", record)
    edges = write(spark.range(20).selectExpr("id AS a", "id + 1 AS b"), "chain")
    nodes = write(spark.range(21).selectExpr("id AS node", "id AS label"), "chain-nodes")
    assert {r.label for r in clusters.connected_labels(edges, nodes).collect()} == {0}
    assert len(plans) > 2 and not any("BroadcastHashJoin" in plan for plan in plans)


def test_similar_documents_share_their_candidate_links(spark, monkeypatch):
    counts, write = {}, near_copies.materialize

    def record(df, name):
        counts[name] = (table := write(df, name)).count()
        return table

    monkeypatch.setattr(near_copies, "materialize", record)
    # Made-up texts of 200 words that differ in one word each.
    texts = [(k, " ".join(f"w{k}x" if i == k % 200 else f"w{i}" for i in range(200))) for k in range(300)]
    groups = near_copies.near_copy_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.component_id for r in groups.collect()} == {0}
    assert counts["near-candidates"] < 2 * 300
