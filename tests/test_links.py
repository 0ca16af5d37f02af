"""Loops and common ancestors among parent links, on rows written out or drawn here; all of them are made up."""

from __future__ import annotations

import random

from kg_audit.plans import ancestors, loops


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def links(spark, pairs):
    return spark.createDataFrame(sorted(set(pairs)), "child string, parent string")


def test_loops_that_share_an_item_are_one(spark):
    pairs = ["ab", "bc", "ca", "cd", "de", "ed", "ee", "xa", "dy", "zz", "ef", "fd", "wz"]
    found = rows(loops.parent_loops(links(spark, map(tuple, pairs))))
    assert found == [*[("a", i, 3) for i in "abc"], *[("d", i, 3) for i in "def"], ("z", "z", 1)]
    assert rows(loops.parent_loops(links(spark, [("a", "b"), ("b", "c"), ("a", "c")]))) == []


def test_loops_match_a_search_from_every_item(spark):
    draw = random.Random(4)
    pairs = {(f"i{draw.randrange(40)}", f"i{draw.randrange(40)}") for _ in range(44)}
    pairs |= {(f"j{draw.randrange(7)}", f"j{draw.randrange(7)}") for _ in range(21)}
    pairs |= {(f"r{i}", f"r{(i + 1) % 12}") for i in range(12)}
    after: dict[str, set] = {}
    for a, b in pairs:
        after.setdefault(a, set()).add(b)

    def reached(item):
        seen, todo = set(), [item]
        while todo:
            for b in after.get(todo.pop(), ()):
                if b not in seen:
                    seen.add(b)
                    todo.append(b)
        return seen

    reach = {i: reached(i) for i in after}
    expected = []
    for i, others in reach.items():
        loop = [o for o in others if i in reach.get(o, ())]
        if loop:
            expected.append((min(loop), i, len(loop)))
    assert rows(loops.parent_loops(links(spark, pairs))) == sorted(expected)


def test_closest_common_ancestor(spark):
    # Two ways up from a; b and e meet in a loop; f stands alone.
    up = links(spark, map(tuple, ["ap", "aq", "pr", "qs", "br", "bs", "rt", "st", "tr", "eb"]))
    lists = [("one", "a"), ("one", "b"), ("two", "a"), ("two", "f"), ("three", "a"), ("four", "b"), ("four", "e"), ("five", "r"), ("five", "t")]
    found = rows(ancestors.closest_common_ancestors(spark.createDataFrame(lists, "item string, value string"), up))
    assert found == [("five", 2, "r", 1), ("four", 2, "b", 1), ("one", 2, "r", 3), ("three", 1, "a", 0), ("two", 2, None, None)]
