"""Conversation repair, whitening and fingerprints against plain answers.

All turns, vectors and texts here are made up for the tests.
"""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from modelgate.llm import conversation_repair as repair
from modelgate.llm import syncmer_prints, whitening

TURNS = "conv_id long, turn long, role string, text string, audit string, place int"


def cheapest_by_trying(initials, faults):
    """Try every string of edits with up to two insertions in each gap."""
    best = None
    for edits in itertools.product("KRD", repeat=len(initials)):
        for gaps in itertools.product(range(3), repeat=len(initials) + 1):
            audit = "I" * gaps[0] + "".join(e + "I" * g for e, g in zip(edits, gaps[1:]))
            cost, roles = 3 * sum(gaps), ["?"] * gaps[0]
            for initial, fault, edit, gap in zip(initials, faults, edits, gaps[1:]):
                if edit != "D" and fault in ("blank", "duplicate"):
                    break
                cost += {"K": 0, "R": 3, "D": 4}[edit] + (3 if edit != "D" and fault == "truncated" else 0)
                roles += {"K": [initial], "R": ["?"], "D": []}[edit] + ["?"] * gap
            else:
                expected = re.fullmatch(r"(s?)(.*)", "".join(roles))
                body = expected[2]
                legal = len(body) % 2 == 0 and all(r in ("?", "ua"[i % 2]) for i, r in enumerate(body))
                if legal and (body or not expected[1]):
                    best = min(best or (cost, audit), (cost, audit))
    return best


@pytest.mark.parametrize("seed", range(12))
def test_parse_finds_the_cheapest_repair(seed):
    pick = random.Random(seed)
    for _ in range(6):
        n = pick.randint(1, 4)
        initials = [pick.choice("suuaat") for _ in range(n)]
        faults = [pick.choice([None, None, "blank", "duplicate", "truncated"]) for _ in range(n)]
        cells = [repair.turn_cell(i, f) for i, f in zip(initials, faults)]
        assert repair.best_repair(repair.span_cell(cells)) == cheapest_by_trying(initials, faults), (initials, faults)


def test_every_way_to_cut_a_span_gives_the_same_cell():
    pick = random.Random(1)
    cells = [repair.turn_cell(pick.choice("sua"), pick.choice([None, "blank", "truncated"])) for _ in range(9)]
    whole = repair.span_cell(cells)
    for cut in range(1, 9):
        assert repair.join(repair.span_cell(cells[:cut]), repair.span_cell(cells[cut:])) == whole


def conversation_rows():
    long = [(3, i, ["user", "assistant"][i % 2], f"Turn {i}.", "x", 0) for i in range(300)]
    return [(1, 0, "system", "Be brief.", "x", 0), (1, 1, "user", "Hi!", "x", 0), (1, 1, "user", "Hi!", "x", 0),
            (1, 2, "user", " \t", "x", 0), (1, 5, "assistant", "Hello", "x", 0),
            (2, None, None, None, "x", 0), (2, None, "user", "No number.", "x", 0),
            (4, 7, "tool", "ok.", "x", 0), *long, (3, 300, "user", "Turn 0.", "x", 0)]


def test_repaired_conversations(spark):
    turns = spark.createDataFrame(conversation_rows(), TURNS).repartition(5)
    plans = {r.conv_id: tuple(r)[1:] for r in repair.repair_plans(turns).collect()}
    assert plans == {1: (2, 1, 1, 1, 2, 11, "KKDDK"), 2: (0, 1, 0, 0, 1, 7, "DKI"), 3: (0, 0, 1, 0, 0, 4, "K" * 300 + "D"),
                     4: (0, 0, 0, 0, 0, 4, "D")}
    rows = repair.repaired_turns(turns, repair.repair_plans(turns)).collect()
    found = {c: [(r.edit, r.role, r.text) for r in sorted(rows, key=lambda r: r.place) if r.conv_id == c] for c in plans}
    assert found[1] == [("K", "system", "Be brief."), ("K", "user", "Hi!"), ("K", "assistant", "Hello")]
    assert found[2] == [("K", "user", "No number."), ("I", "assistant", "")]
    assert found[3] == [("K", r[2], r[3]) for r in conversation_rows()[8:308]] and found[4] == []
    assert repair.repair_plans(turns.limit(0)).count() == 0


def test_whitening_matches_a_plain_eigendecomposition(spark):
    pick = np.random.default_rng(3)
    x = pick.normal(size=(400, 12)) @ np.diag(np.geomspace(3, 0.05, 12)) @ np.linalg.qr(pick.normal(size=(12, 12)))[0] + 5
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(900, x[3].tolist(), 1), (901, x[3].tolist(), 1)]
    odd = [(950, None, 1), (951, [1.0] * 11 + [None], 1), (952, [1.0] * 11 + [float("nan")], 1), (953, [1.0], 1), (954, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, component int").repartition(4)
    found = whitening.whiten(table, components=8, scale=1000, offset=7).toPandas()
    whole = np.floor(x * 1000).astype(np.int64) + 7
    centred = whole - whole.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    white = found.pivot(index="vec_id", columns="component", values="whitened")
    assert sorted(white.index) == [*range(400), 900, 901] and set(found.n) == {400}
    want = centred @ vectors / np.sqrt(values)
    signs = np.sign((white.loc[:399].to_numpy() * want).sum(axis=0))
    assert np.abs(white.loc[:399].to_numpy() * signs - want).max() < 1e-8
    assert found.identity_error.max() < 1e-9
    explained = found[found.vec_id == 0].explained.to_numpy()
    assert np.allclose(explained, values / (centred ** 2).sum() * 400, rtol=1e-9)
    exact = {i: int(((400 * v - whole.sum(axis=0)) ** 2).sum()) for i, v in enumerate(whole)}
    assert {r.vec_id: int(r.deviation) for r in found.itertuples() if r.vec_id < 400} == exact


def test_whitening_of_few_directions_repeated_variances_and_no_rows(spark):
    corners = [(i, [float(a), float(b), 2.0, float(a)]) for i, (a, b) in enumerate(itertools.product((0, 1, 2), repeat=2))]
    table = spark.createDataFrame(corners, "vec_id long, embedding array<double>")
    found = whitening.whiten(table).toPandas()
    assert set(found.component) == {1, 2} and found.identity_error.max() < 1e-9
    assert found[found.component == 1].explained.iloc[0] == pytest.approx(2 / 3)
    square = spark.createDataFrame([(i, [float(a), float(b), float(c)]) for i, (a, b, c) in
                                    enumerate(itertools.product((0, 1), repeat=3))], table.schema)
    equal = whitening.whiten(square).toPandas()
    assert set(equal.component) == {1, 2, 3} and equal.identity_error.max() < 1e-9
    assert whitening.whiten(table.filter("vec_id = 1")).count() == whitening.whiten(table.limit(0)).count() == 0


def test_deviations_beyond_64_bits_stay_exact():
    x = np.array([[0, 0], [3 << 30, 1]])
    fit = whitening.Whitening(1 << 20, np.array([1 << 50, 5]), np.eye(2), np.ones(2), 1.0)
    want = [sum(((1 << 20) * int(a) - s) ** 2 for a, s in zip(row, (1 << 50, 5))) for row in x]
    assert whitening._deviations(x, fit) == want and want[1] > 1 << 63


def prose(pick, n):
    return " ".join("".join(pick.choice("abcdefghijklmnopqrstuvwxyzé") for _ in range(pick.randint(2, 9))) for _ in range(n))


def test_syncmers_are_the_substrings_with_the_least_inner_one_at_an_edge():
    data = prose(random.Random(2), 60).encode()
    size, inner = syncmer_prints.LENGTH, syncmer_prints.INNER
    rank = lambda s: int(syncmer_prints.mix(np.frombuffer(s, "<u8"))[0])
    count = 0
    for i in range(len(data) - size + 1):
        ranks = [rank(data[j:j + inner]) for j in range(i, i + size - inner + 1)]
        count += min(ranks) in (ranks[0], ranks[-1])
    found, first = syncmer_prints._anchors(np.frombuffer(data * 2, np.uint8), np.array([0, len(data), 2 * len(data)]))
    assert first.tolist() == [0, count, 2 * count] and (found[:count] == found[count:]).all()


def test_likeness_of_fingerprints(spark):
    pick = random.Random(4)
    a, b = prose(pick, 4000), prose(pick, 4000)
    half, swapped = a[:len(a) // 2], a[len(a) // 2:] + a[:len(a) // 2]
    pairs = [(a, a), (a, b), (a, half + b[:len(b) // 2]), (a, "x" + a), (a, swapped), ("", None), ("", a), ("short", "short"),
             ("short", "other"), ("la " * 900, "la " * 450 + b[:1350])]
    table = spark.createDataFrame(pairs, "a string, b string").repartition(1)
    prints = table.select(syncmer_prints.fingerprint("a").alias("a"), syncmer_prints.fingerprint("b").alias("b"))
    found = [tuple(r) for r in prints.select("a", "b", syncmer_prints.likeness("a", "b")).collect()]
    found = {pair: r for pair, r in zip(pairs, found)}
    near = [found[p][2] for p in pairs]
    assert near[0] == 1 and near[1] < 0.02 and 0.35 < near[2] < 0.65 and near[3] > 0.97
    assert 0.45 < near[4] < 0.65, "only one of the two halves is in the same order"
    assert near[5] == 1 and near[6] == 0 and near[7] == 1 and near[8] == 0 and 0.3 < near[9] < 0.7
    assert found[pairs[5]][:2] == ("", "") and len(found[pairs[0]][0]) == 8 * syncmer_prints.ANCHORS
    assert pa.array(["", None]).null_count == 1 and syncmer_prints.fingerprints(pa.array([], pa.string())).to_pylist() == []
