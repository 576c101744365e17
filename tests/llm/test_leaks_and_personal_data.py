"""Benchmark leaks under edits, and personal data.  All personal data here is
made up for the tests."""

import itertools
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweave.llm import decontamination as dc
from clickweave.llm import personal_data as pd
from tests.llm.rows import ODD_TEXTS, documents, words


def edited(item, share, draw):
    item = list(item)
    for _ in range(int(share * len(item))):
        at = draw.randrange(len(item))
        item[at : at + draw.randrange(2)] = ["other"] * draw.randrange(2)
    return item


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 4), min_size=1, max_size=70), st.lists(st.integers(0, 4), max_size=40))
def test_best_match_is_the_least_edit_distance(item, text):
    assert dc.best_match(item, text)[0] == plain_distance(item, text)


def test_recall_under_edits():
    draw = random.Random(6)
    benchmark = [words(draw.randrange(15, 60), i) for i in range(150)]
    items = dc.Items([(i, " ".join(w)) for i, w in enumerate(benchmark)])
    for share, least in ((0.0, 1.0), (0.1, 0.97), (0.2, 0.93)):
        texts = [" ".join([*words(99, 1000 + i), *edited(w, share, draw), *words(50, 2000 + i)]) for i, w in enumerate(benchmark)]
        found = [any(f[0] == i for f in found) for i, found in enumerate(items.find(texts))]
        assert sum(found) / len(found) >= least, share


def without(item, count, draw):
    left_out = draw.sample(range(len(item)), count)
    return [w for i, w in enumerate(item) if i not in left_out]


def test_items_with_missing_words_are_found_where_they_are_the_whole_text():
    draw = random.Random(7)
    for length, missing in ((5, 1), (10, 1), (16, 2)):
        benchmark = [words(length, i) for i in range(400)]
        items = dc.Items([(i, " ".join(w)) for i, w in enumerate(benchmark)])
        found = items.find([" ".join(without(w, missing, draw)) for w in benchmark])
        assert sum(any(f[:2] == (i, missing) for f in some) for i, some in enumerate(found)) >= 0.95 * len(benchmark), length


def test_recall_with_the_most_edits_accepted():
    draw = random.Random(9)
    benchmark = [words(15, i) for i in range(1500)]
    items = dc.Items([(i, " ".join(w)) for i, w in enumerate(benchmark)])
    for kind in ("missing", "other", "more"):
        texts = []
        for i, item in enumerate(benchmark):
            item = list(item)
            for at in sorted(draw.sample(range(1, 15), 3), reverse=True):
                item[at : at + (kind != "more")] = [] if kind == "missing" else ["other"]
            texts.append(" ".join([*words(20, 10_000 + i), *item, *words(20, 20_000 + i)]))
        found = [any(f[:2] == (i, 3) for f in some) for i, some in enumerate(items.find(texts))]
        assert sum(found) / len(found) >= dc.TARGET_RECALL, kind


def test_leaks_in_a_table(spark):
    item = " ".join(words(30, 1))
    short = "Only four words here"
    benchmark = spark.createDataFrame([(7, item), (8, short), (9, None), (10, "?!")], "item_id long, text string")
    texts = [*ODD_TEXTS, f"Before. {item.upper()}! After.", f"x {short.lower()}", " ".join(words(400, 5))]
    docs = documents(spark, texts)
    found = {(r["doc_id"], r["item_id"]): r for r in dc.find_leaks(docs, benchmark).collect()}
    first = len(ODD_TEXTS)
    assert set(found) == {(first, 7), (first + 1, 8)}
    row = found[first, 7]
    assert texts[first][row["start"] : row["end"]] == item.upper() and row["edits"] == 0
    clean = dc.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(texts) - 2
    assert dc.find_leaks(docs, benchmark.limit(0)).count() == 0 == dc.find_leaks(docs.limit(0), benchmark).count()


PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def plain_spans(text):
    def fits(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == 1:
            return all(int(p) <= 255 for p in match.split("."))
        if kind == 2:
            doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
        return kind == 0 or 8 <= len(digits) <= 15

    return [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if fits(k, m[0])]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(["a", "é", "_", "%", "@", ".", "-", "+", " ", "(", ")", "1", "25", "255", "7", "4000056655665556", "b.c"]), max_size=30).map("".join))
def test_base_spans_match_the_patterns(text):
    assert pd.base_spans(text) == plain_spans(text)


def test_repeated_number_without_its_mark_is_found(spark):
    draw = random.Random(8)
    number = lambda: f"({draw.randrange(100, 999)}) 555-{draw.randrange(1000, 9999)}"
    texts = [f"Call +1 {number()} or mail a{i}@example.com. {'Item ' + number() if i % 3 else ''}" for i in range(60)]
    texts.append("Call +1 (234) 555-6789 now. Later: 1 (234) 555-6789 again, not 1 (222) 555-0000.")
    docs = documents(spark, [*texts, *ODD_TEXTS])
    rows = {r["doc_id"]: r for r in pd.find_personal_data(docs, pd.learn_field(docs)).collect()}
    assert len(rows) == len(texts) + len(ODD_TEXTS)
    last = rows[60]
    spans = [texts[60][int(a) : int(b)] for _, a, b in (s.split(":") for s in last["spans"].split(","))]
    assert last["n_phone"] == 1 and spans[:2] == ["+1 (234) 555-6789", "1 (234) 555-6789"]
    assert all(rows[i]["spans"] == "" for i in range(61, 61 + len(ODD_TEXTS)))
    assert pd.find_personal_data(docs.limit(0), pd.learn_field(docs.limit(0))).count() == 0


def test_repeats_without_their_mark(spark):
    """Invented cards and phone numbers, repeated where the patterns miss them, among
    numbers of the same lengths that are nobody's."""
    draw, texts, planted = random.Random(21), [], set()

    def card():
        digits = "4" + "".join(draw.choices("0123456789", k=14))
        return next(digits + d for d in "0123456789" if plain_spans(digits + d))

    def other():
        number = "9" + "".join(draw.choices("0123456789", k=15))
        return number if not plain_spans(number) else other()

    def phone():
        return f"1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"

    for i in range(400):
        number, call = card(), phone()
        text = f"Paid with {number} today, order {other()} shipped. Call +{call} soon. "
        if i % 4 == 0:
            start = len(text) + len("Log: 9000000000000000 ")
            text += f"Log: {other()} {number} done."
            planted.add((i, f"card:{start}:{start + 16}"))
        if i % 4 == 1:
            start = len(text) + len("Again ")
            text += f"Again {call} please."
            planted.add((i, f"phone:{start}:{start + len(call)}"))
        if i % 4 == 2:
            text += f"Then {other()} and {other()} came."
        texts.append(text)
    docs = documents(spark, texts)
    found = set()
    for row in pd.find_personal_data(docs, pd.learn_field(docs)).collect():
        base = pd.spelled(plain_spans(texts[row["doc_id"]])).split(",")
        found |= {(row["doc_id"], s) for s in row["spans"].split(",") if s not in base}
    right = len(found & planted)
    assert right >= 0.95 * len(planted) and right >= 0.95 * len(found)


def test_chances_are_exact_where_links_form_no_loop():
    draw = np.random.default_rng(3)
    names = ["a", "b", "c", "d"]
    counts = {(n, k, 0): int(draw.integers(1, 30)) for n in names for k in range(5)}
    counts |= {("chain", a, b): int(draw.integers(1, 30)) for a in range(5) for b in range(5)}
    field = pd.MentionField(counts)
    for keys in ([1, 2, 3, 4], [1], []):
        size = len(keys)
        label = np.full(size, pd.UNKNOWN, np.int8)
        label[2:3] = 1
        found = pd.Mentions(np.arange(size), np.arange(size) + 1, label, names[:size], np.array(keys, np.int64))
        exact = np.zeros((size, 5))
        for labels in itertools.product(range(5), repeat=size):
            if size > 2 and labels[2] != 1:
                continue
            chance = np.prod([field.shapes[n][k] for n, k in zip(names[:2] + names[3:], labels[:2] + labels[3:])])
            chance *= np.prod([field.pairs["chain"][a, b] for a, b in itertools.pairwise(labels)])
            exact[range(size), labels] += chance
        if size:
            exact /= exact.sum(1, keepdims=True)
        assert np.allclose(field.beliefs(found), exact, atol=1e-3)


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "+1" * 100_000, "1." * 100_000, "1 " * 150_000):
        pd.MentionField({}).spans(text)


def test_addresses_with_many_zeros():
    text = "0" * 5000 + "1.0.00.255"
    assert (1, 0, len(text)) in pd.base_spans(text)
    assert pd.base_spans("1.2.3.0256") == []


def test_leaks_equal_a_comparison_with_every_item(spark):
    """Texts with items of every length, a fifth of whose words are missing or new."""
    draw, items, texts, hits = random.Random(8), [], [], 0
    vocabulary = words(900, 31)
    for size in range(6, 60):
        items.append(draw.choices(vocabulary, k=size))
        for _ in range(3):
            copy = list(items[-1])
            for at in sorted(draw.sample(range(size), size // 5), reverse=True):
                copy[at : at + 1] = draw.choice(([], ["new"]))
            texts.append(" ".join([*draw.choices(vocabulary, k=30), *copy, *draw.choices(vocabulary, k=30)]))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in dc.find_leaks(documents(spark, texts), benchmark).collect()}
    near = {}
    for i, text in enumerate(texts):
        symbols = {w: n for n, w in enumerate({*text.split(), *vocabulary})}
        for j, item in enumerate(items):
            edits, _ = dc.best_match([symbols[w] for w in item], [symbols[w] for w in text.split()])
            if edits <= len(item) / 5:
                near[i, j] = edits
    assert len(near) >= len(texts) and set(found) <= set(near)
    for first in range(0, 54, 9):  # items of nine lengths each
        some = {k for k in near if first <= k[1] < first + 9}
        assert len(some & set(found)) >= 0.95 * len(some)
    assert all(near[k] <= edits for k, edits in found.items())


def test_leaks_of_empty_tables(spark):
    none, some = documents(spark, []), documents(spark, ["a b c d e f g"])
    benchmark = some.select(some.doc_id.alias("item_id"), "text")
    assert dc.find_leaks(none, benchmark).count() == dc.find_leaks(some, benchmark.where("false")).count() == 0
    assert dc.without_leaks(some, benchmark.where("false")).count() == 1
