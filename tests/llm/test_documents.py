"""Near duplicates, repeated passages, benchmark items, language and mixing against small worked cases."""

from __future__ import annotations

import itertools
import math
import random

import pandas as pd

from tillwright.llm.decontamination import with_benchmark_items, without_benchmark_items
from tillwright.llm.language_id import fit_language_field, with_language
from tillwright.llm.mixing import mix_documents, mixed
from tillwright.llm.near_dedup import near_duplicates, without_near_duplicates
from tillwright.llm.repeated_spans import _spanned, without_repeated_spans

DOCS = "doc_id bigint, text string, _id string, source string, copies string, score string"


def _docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "s", "y", "z") for i, t in rows], DOCS)


def _shingles(text):
    tokens = "".join(ch.lower() if ch.isascii() else ch for ch in text or "").split()
    return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))} if tokens else set()


def _brute_force(rows):
    label = {i: i for i, _ in rows}
    sets = {i: _shingles(t) for i, t in rows}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(label, 2):
            x, y = sets[a], sets[b]
            if x and y and label[a] != label[b] and 100 * len(x & y) >= 75 * len(x | y):
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return {i: (len(sets[i]), label[i]) for i, _ in rows}


def test_near_duplicates_match_brute_force(spark, prose):
    rng, rows = random.Random(1), []
    for group in range(12):
        words = prose(group, 120).split()
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    rows += [(100, None), (101, " \n"), (102, "Two words"), (103, "two WORDS"), (104, "É x"), (105, "é x"), (106, rows[0][1])]
    found = {r.doc_id: r for r in near_duplicates(_docs(spark, rows)).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == _brute_force(rows)
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_near_duplicates_among_many_texts_on_one_template(spark, prose):
    # Two texts on the template overlap by 74%; each of the first eight has a partner at 76%.
    template = prose(1, 300)
    rows = [(i, f"{template} {prose(1000 + i, 53)}") for i in range(1000)]
    rows += [(5000 + i, f"{rows[i][1].rsplit(' ', 47)[0]} {prose(9000 + i, 47)}") for i in range(8)]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(_docs(spark, rows)).collect()}
    expected = {i: i for i, _ in rows} | {5000 + i: i for i in range(8)}
    assert found == expected


def test_near_duplicate_filter_keeps_columns_and_odd_rows(spark, prose):
    text = prose(3, 60)
    rows = [(1, text), (1, text), (2, text), (3, None), (None, prose(4, 60)), (None, prose(5, 60))]
    kept = without_near_duplicates(_docs(spark, rows))
    assert kept.columns == ["doc_id", "text", "_id", "source", "copies", "score"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "None", "None"]
    assert without_near_duplicates(_docs(spark, rows).where("false")).count() == 0


def test_repeated_passage_stays_in_the_first_document(spark, prose):
    passage = prose(7, 56)
    own = {i: prose(100 + i, 40) for i in range(4)}
    rows = [(i, f"{own[i]}\n{passage}\n{own[i][::-1]}.") for i in range(3)]
    rows += [(3, own[3] + " Short line. Another line."), (4, "Short line. Another line."), (5, None), (6, ""), (7, passage), (7, passage)]
    out = {r.doc_id: r.text for r in without_repeated_spans(_docs(spark, rows)).collect()}
    before = dict(rows)
    assert out == {0: before[0], 1: before[1].replace(passage + "\n", ""), 2: before[2].replace(passage + "\n", "")} | {
        3: before[3], 4: before[4], 5: None, 6: "", 7: ""
    }


def test_spans_leave_a_task_after_a_few_hundred_texts(prose):
    texts = pd.DataFrame({"doc": range(1000), "text": [prose(i, 40) for i in range(1000)]})
    parts = list(_spanned(iter([texts])))
    assert max(part["doc"].nunique() for part in parts) <= 250
    assert set(pd.concat(parts)["doc"]) == set(texts["doc"])


def test_repeat_within_one_text_and_very_long_text(spark, prose):
    passage = prose(8, 48)
    long = " ".join(prose(i, 400) for i in range(200, 260))
    out = {r.doc_id: r.text for r in without_repeated_spans(_docs(spark, [(1, f"{passage} {passage}"), (2, long)])).collect()}
    assert out == {1: passage + " ", 2: long}
    assert without_repeated_spans(_docs(spark, []).where("false")).count() == 0


def test_repeated_passages_with_columns_of_any_name(spark, prose):
    passage = prose(31, 80)
    docs = _docs(spark, [(1, passage), (2, f"{passage} {prose(32, 40)}")]).selectExpr(
        "doc_id", "text", "doc_id as _doc", "'x' as _cuts", "'y' as row", "'z' as `a.b`"
    )
    out = without_repeated_spans(docs)
    assert out.columns == docs.columns
    kept = {r[0]: tuple(r)[2:] for r in out.collect()}
    assert kept == {1: (1, "x", "y", "z"), 2: (2, "x", "y", "z")}


def test_benchmark_items_with_other_numbers_and_names(spark, prose):
    item = "A farmer named Alice has 12 apples and gives 12 apples to her brother, who walks 5 km home every day."
    reworded = item.replace("Alice", "Maria").replace("12", "30").replace("5 km", "9 miles")
    inconsistent = item.replace("12 apples and", "30 apples and")
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "Too short"), (4, prose(9, 30))], "item_id bigint, text string")
    rows = [(1, f"{prose(1, 50)}\n{item}"), (2, f"{prose(2, 50)} {reworded} {prose(3, 20)}"), (3, inconsistent), (4, prose(4, 50))]
    rows += [(5, prose(9, 30).upper()), (6, None), (7, ""), (8, "Too short")]
    docs = _docs(spark, rows)
    held = {r.doc_id: r["_items"] for r in with_benchmark_items(docs, items).collect()}
    assert held == {1: [1], 2: [1], 3: [], 4: [], 5: [4], 6: [], 7: [], 8: [3]}
    kept = without_benchmark_items(docs, items)
    assert kept.columns == docs.columns and kept.count() == 4
    assert without_benchmark_items(docs, items.where("false")).count() == 8


# Made-up lines in four alphabets of habit, enough to tell apart.
LINES = {
    "en": "the quick people with their things are walking through the town and thinking",
    "de": "der schnelle mensch und die kinder gehen durch die stadt und denken nicht",
    "fr": "les gens rapides avec leurs choses marchent dans la ville et ils pensent",
}


def test_benchmark_items_word_for_word(spark, prose):
    items = ["Add 12, 7, 9, 15, 3 and 8.", "Name the largest moon of Saturn.", "Define osmosis briefly", "..."]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    # Made-up documents that quote the items, two of them after a heading.
    texts = [f"{prose(i, 40)} Q7) {item} {prose(50 + i, 40)}" for i, item in enumerate(items[:3])]
    texts += [f"{prose(9, 40)} ... Add 12, 7, 9, 15, 3 or 8."]
    found = {r.doc_id: r["_items"] for r in with_benchmark_items(_docs(spark, enumerate(texts)).drop("_items"), benchmark).collect()}
    assert found == {0: [0], 1: [1], 2: [2], 3: []}


def test_language_of_texts_and_of_words(spark):
    rng = random.Random(2)
    made = lambda lang, n: " ".join(rng.choices(LINES[lang].split(), k=n))
    rows = [(made(lang, 30) + "\n" + made(lang, 30), lang) for lang in LINES for _ in range(40)]
    field = fit_language_field(spark.createDataFrame([*rows, (None, "en"), ("abc", None)], "text string, lang string"))
    asked = [(i, made(lang, 25)) for i, lang in enumerate(LINES)] + [(8, None), (9, "12 % 34"), (10, "")]
    out = {r.doc_id: (r.lang_pred, r.score) for r in with_language(_docs(spark, asked), field).collect()}
    assert [out[i][0] for i in range(3)] == list(LINES) and all(0.5 < out[i][1] <= 1 for i in range(3))
    assert out[8] == out[9] == out[10] == ("und", 0.0)
    labels = [lang for _, lang in field.label_words(LINES["en"] + " " + LINES["de"])]
    half = len(LINES["en"].split())
    assert labels[: half - 2] == ["en"] * (half - 2) and labels[half + 2 :] == ["de"] * (len(labels) - half - 2)


def test_language_without_labels(spark):
    docs = _docs(spark, [(1, "words")])
    field = fit_language_field(spark.createDataFrame([("words", None)], "text string, lang string"))
    assert with_language(docs, field).first().lang_pred == "und"


def _targets(sizes):
    """Shares by weight, with what is over the cap dealt out again until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 3 * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        free -= over
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choices(["a", "b", "c", "d", None], [1, 60, 20, 2, 10])[0], rng.randint(0, 40)) for i in range(3000)]
    out = mixed(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")).collect()
    sizes, taken = {}, {}
    for r in out:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
    expected = _targets(sizes)
    assert len(out) == len(rows) and {r.source: r.source_size for r in out} == sizes
    for r in out:
        assert math.isclose(r.target, expected[r.source], rel_tol=1e-9)
        assert abs(taken[r.source] - r.target) <= 20


def test_mix_of_odd_documents(spark):
    docs = _docs(spark, [(1, "one two three"), (1, "one two three"), (2, None), (3, " ")])
    out = mix_documents(docs)
    assert set(out.columns) == set(docs.columns) and [r.doc_id for r in out.collect()] == [1, 1]
    assert mix_documents(docs.where("false")).count() == 0
