"""Flow diagram nodes and links from a fixed set of paths."""

from __future__ import annotations

from stageflow.plans.flows import links_of, nodes_of
from stageflow.sources.schemas import PATHS_SCHEMA

PATHS = [
    ("A", "X", "A", "A", "A", "phase2a", 100.0),
    ("Unknown", "X", "Unknown", "Unknown", "A", "none", 60.0),
    ("Unknown", "X", "Unknown", "Unknown", "B", "phase1", 50.0),
    ("C", "C", "C", "C", "C", "phase1", 5.0),
]


def _paths(spark):
    return spark.createDataFrame(PATHS, PATHS_SCHEMA)


def test_nodes_of_graph_example(spark):
    palette = spark.createDataFrame([("A", "#112233")], "label string, color string")
    rows = nodes_of(_paths(spark), palette, top_n=3).orderBy("node_id").collect()
    got = [(r.node_id, r.stage_index, r.label, r.total, r.position, r.n_nodes, r.x,
            round(r.y, 6), r.color, r.node_key) for r in rows]
    grey = "#7F8C8D"
    assert got == [
        (0, 0, "Unknown", 110.0, 0, 2, 0.0, 0.05, grey, "stage1_Unknown"),
        (1, 0, "A", 100.0, 1, 2, 0.0, 0.95, "#112233", "stage1_A"),
        (2, 1, "X", 210.0, 0, 1, 0.25, 0.05, grey, "stage2_X"),
        (3, 2, "Unknown", 110.0, 0, 2, 0.5, 0.05, grey, "stage3_Unknown"),
        (4, 2, "A", 100.0, 1, 2, 0.5, 0.95, "#112233", "stage3_A"),
        (5, 3, "Unknown", 110.0, 0, 2, 0.75, 0.05, grey, "stage4_Unknown"),
        (6, 3, "A", 100.0, 1, 2, 0.75, 0.95, "#112233", "stage4_A"),
        (7, 4, "A", 160.0, 0, 2, 1.0, 0.05, "#112233", "stage5_A"),
        (8, 4, "B", 50.0, 1, 2, 1.0, 0.95, grey, "stage5_B"),
    ]


def test_links_of_graph_example(spark):
    rows = links_of(_paths(spark), top_n=3).orderBy("link_id").collect()
    ends = [(r.link_id, r.source, r.target) for r in rows]
    assert ends == [
        (0, 0, 2), (1, 1, 2), (2, 0, 2),
        (3, 2, 3), (4, 2, 4), (5, 2, 3),
        (6, 3, 5), (7, 4, 6), (8, 3, 5),
        (9, 5, 8), (10, 6, 7), (11, 5, 7),
    ]
    classes = {r.link_id: (r.link_class, r.color) for r in rows}
    assert classes[9] == ("phase1", "rgba(46, 204, 113, 0.5)")
    assert all(c == ("default", "rgba(189, 195, 199, 0.3)") for i, c in classes.items() if i != 9)
    assert [r.path_order for r in rows[:3]] == [0, 1, 2]
    assert {r.hop for r in rows} == {0, 1, 2, 3}


def test_no_paths_no_nodes_or_links(spark):
    empty = spark.createDataFrame([], PATHS_SCHEMA)
    assert nodes_of(empty, None).count() == 0
    assert links_of(empty).count() == 0
