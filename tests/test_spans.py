"""The span algebra against all pairs in plain Python, and the passage rules on a few sentences."""

import random
from itertools import product

from quarry.operators import spans as sp
from quarry.plans.passages import description_passages


def smallest(found):
    return {a for a in found if not any(a != b and a[0] == b[0] and a[1] <= b[1] and b[2] <= a[2] for b in found)}


def joined(one, other, gap):
    return smallest({(a[0], a[1], b[2]) for a, b in product(one, other) if a[0] == b[0] and 0 <= b[1] - a[2] <= gap})


def inside(a, b):
    return a[0] == b[0] and b[1] <= a[1] and a[2] <= b[2]


def test_operations_equal_all_pairs(spark):
    """Nested rules, so that spans of several positions meet, overlap and repeat."""
    random.seed(3)
    texts = {i: random.choices("abcdx", k=random.choice([1, 5, 40, 80])) for i in range(60)}
    words = [(i, pos, term) for i, text in texts.items() for pos, term in enumerate(text)]
    frame = spark.createDataFrame(words, "id int, pos int, term string").repartition(4).persist()
    at = {t: {(i, pos, pos + 1) for i, pos, term in words if term == t} for t in "abcd"}
    a, b, c, d = (sp.term_spans(frame, "id", t) for t in "abcd")
    rows = lambda spans: sorted(map(tuple, spans.collect()))
    ab, cd = joined(at["a"], at["b"], 3), smallest(joined(at["c"], at["d"], 5) | joined(at["d"], at["c"], 5))
    f_ab, f_cd = sp.ordered(a, b, 3), sp.near(c, d, 5)
    assert rows(f_ab) == sorted(ab) and rows(f_cd) == sorted(cd)
    assert rows(sp.near(f_ab, f_cd, 2)) == sorted(smallest(joined(ab, cd, 2) | joined(cd, ab, 2)))
    assert rows(sp.either(f_ab, f_cd, c)) == sorted(smallest(ab | cd | at["c"]))
    assert rows(sp.containing(f_cd, f_ab)) == sorted(x for x in cd if any(inside(y, x) for y in ab))
    assert rows(sp.within(f_ab, f_cd)) == sorted(x for x in ab if any(inside(x, y) for y in cd))
    clear = lambda x, y: x[0] != y[0] or y[1] >= x[2] + 2 or y[2] <= x[1] - 1
    assert rows(sp.avoiding(f_ab, f_cd, before=1, after=2)) == sorted(x for x in ab if all(clear(x, y) for y in cd))
    assert rows(sp.ending_by(f_ab, 10)) == sorted(x for x in ab if x[2] <= 10)
    frame.unpersist()


def test_passage_rules(spark):
    texts = {
        1: "Slow, slow delivery was late.",  # the nearer "slow", and "late" after it
        2: "great great case, bad lid, good good price",
        3: "works but broke soon, otherwise great",
        4: "delivery " + "x " * 11 + "late",  # eleven words between: too far
        5: "one two three four five six seven eight nine Perfect great",
        6: None,
        7: "",
    }
    rows = description_passages(spark.createDataFrame([*texts.items()], "listing_id long, description string")).collect()
    assert sorted(map(tuple, rows)) == [
        ("early_praise", 2, 0, 1), ("early_praise", 2, 1, 2), ("early_praise", 3, 5, 6), ("early_praise", 5, 9, 10),
        ("hidden_flaw", 3, 2, 3),
        ("late_delivery", 1, 1, 3), ("late_delivery", 1, 2, 5),
        ("mixed_praise", 2, 1, 6),
    ]
