import random

from gapwright.operators import graphs
from tests.support import assert_same_rows, create_df


def count_passes(monkeypatch):
    materialize, passes = graphs.materialize, []
    monkeypatch.setattr(
        graphs, "materialize", lambda df: passes.append(1) or materialize(df)
    )
    return passes


def test_connected_components_of_long_chain_star_and_cycle(spark, monkeypatch):
    chain = random.Random(0).sample(range(1000, 1200), 200)
    star, cycle = list(range(50, 0, -1)), [70, 72, 71]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    edges += [(70, 72), (72, 71), (71, 70), (70, 71), (99, 99)]
    passes = count_passes(monkeypatch)
    components_df = graphs.connected_components(
        create_df(spark, "a int, b int", edges), "a", "b"
    )
    expected = [(node, min(nodes)) for nodes in (chain, star, cycle) for node in nodes]
    assert_same_rows(components_df, expected)
    assert len(passes) < 25


def test_resolves_ends_of_long_and_merging_chains(spark, monkeypatch):
    edges = [(node, node + 1) for node in range(500)] + [
        (500, None),
        (900, 250),
        (901, None),
    ]
    passes = count_passes(monkeypatch)
    chain_ends_df = graphs.resolve_chain_ends(
        create_df(spark, "node int, successor int", edges)
    )
    expected = [(node, 500, 500 - node) for node in range(501)] + [
        (900, 500, 251),
        (901, 901, 0),
    ]
    assert_same_rows(chain_ends_df, expected)
    assert len(passes) < 12
