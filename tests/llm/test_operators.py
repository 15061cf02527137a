"""Operators for training text against plain Python on small made-up rows, odd ones included."""

import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_alike
from tallyfold.llm.automata import FormatAutomaton
from tallyfold.llm.components import connected_components
from tallyfold.llm.credentials import find_secrets
from tallyfold.llm.decontamination import find_benchmark_passages, longest_quotes
from tallyfold.llm.importance import largest, resample
from tallyfold.llm.language_id import identify_languages, learn_profiles
from tallyfold.llm.line_dedup import drop_repeated_lines
from tallyfold.llm.mixing import mix_sources
from tallyfold.llm.near_duplicates import linked_sets, near_duplicates, shingle_set
from tallyfold.llm.quality_rules import judge_quality, text_counts
from tallyfold.llm.toxicity import chain_marginals, score_toxicity, train
from tallyfold.llm.url_filters import filter_urls

SCHEMA = "doc_id long, text string, lang string, source string, kept string, n_lines int"


def documents(spark, texts, lang="en", source="a"):
    """Documents numbered from 0, with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, lang, source, "x", 7) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """A null, an empty and a blank text, a null id, a repeated row and a very long text."""
    rows = [(1, None), (2, ""), (3, " \n\t"), (None, "some words here and there"), (4, "twice the same"),
            (4, "twice the same"), (5, "long text " * 50_000), (6, "12345 !!"), (7, "Stra\u00dfe \U0001f600 \u00c9t\u00e9")]
    return spark.createDataFrame([(i, t, None, None, "x", 7) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def made_up_text(rng, words=60):
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(words))


def test_repeated_lines_stay_in_the_first_document_only(spark, odd, nothing):
    texts = ["A shared line here\nown one", " a SHARED line here\t\nshort\nA shared line here", None, "short\nshort", "\n", "own \u00c9 line of four"]
    got = {r.doc_id: r for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i].text for i in range(6)] == [texts[0], "short", "", texts[3], "\n", texts[5]]
    assert [(got[i].n_lines, got[i].n_dropped) for i in range(6)] == [(2, 0), (3, 2), (1, 0), (2, 0), (2, 0), (1, 0)]
    assert got[1].kept == "x"
    assert drop_repeated_lines(odd).count() == odd.count()
    assert drop_repeated_lines(nothing).count() == 0


def test_near_duplicates_are_the_components_of_exact_similarity(spark, odd, nothing):
    rng = np.random.default_rng(3)
    texts = []
    for _ in range(12):
        base = made_up_text(rng).split()
        for edits in (0, 0, 1, 2, 4, 6):
            copy = list(base)
            for place in rng.integers(0, len(copy), edits):
                copy[place] = "changed"
            texts.append(" ".join(copy))
    sets = [set(shingle_set(t.encode(), 4).tolist()) for t in texts]
    lowest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b):
                    lowest[i] = min(lowest[i], lowest[j])
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts), 4).collect()}
    assert [got[i].component_id for i in range(len(texts))] == lowest
    assert [got[i].kept for i in range(len(texts))] == [i == c for i, c in enumerate(lowest)]
    found = near_duplicates(odd).collect()
    assert len(found) == odd.count() and all(r.kept for r in found)
    assert near_duplicates(nothing).count() == 0


def test_one_row_stays_of_alike_rows_without_ids_and_of_repeated_rows(spark):
    rng = np.random.default_rng(11)
    alone, shared, repeated, other = (made_up_text(rng) for _ in range(4))
    rows = [(None, alone), (None, alone), (None, alone + " more"), (None, shared + " more"), (3, shared), (5, repeated), (5, repeated), (5, other)]
    table = spark.createDataFrame([(i, t, "en", "a", "x", 7) for i, t in rows], SCHEMA)
    found = near_duplicates(table).collect()
    assert len(found) == len(rows) and {r.component_id for r in found if r.doc_id is None} == {None, 3}
    left = [(r.doc_id, r.text) for r in keep_one_of_alike(spark, table, "").collect()]
    assert len(left) == 4 and set(left) - {(None, alone), (None, alone + " more")} == {(3, shared), (5, repeated), (5, other)}


def test_linked_sets_follow_chains():
    sets = [np.arange(i, i + 20, dtype=np.uint64) for i in (0, 2, 4, 100, 102, 300)]
    assert linked_sets(sets, 80).tolist() == [0, 0, 0, 3, 3, 5]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (7, 7), (91, 90)], "node long, linked long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90}


def test_benchmark_passages_are_found_with_few_edits(spark, odd, nothing):
    rng = np.random.default_rng(5)
    item = made_up_text(rng, 30)
    edited = item.replace(item[60:63], "x", 1).upper()
    texts = [f"before {item}, after", f"{made_up_text(rng)}\n{edited}!", made_up_text(rng), item[:60], None]
    benchmark = spark.createDataFrame([(9, item), (8, None), (7, "tiny"), (None, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_benchmark_passages(documents(spark, texts), benchmark).collect()}
    assert got == {(0, 9), (1, 9)}
    assert find_benchmark_passages(odd, benchmark).count() == 0
    assert find_benchmark_passages(documents(spark, texts), benchmark.limit(0)).count() == 0
    assert find_benchmark_passages(nothing, benchmark).count() == 0


@pytest.mark.parametrize("block_bytes", [2_000_000, 200])
def test_repeated_documents_repeat_for_any_size_of_benchmark(spark, monkeypatch, block_bytes):
    monkeypatch.setattr("tallyfold.llm.decontamination.BLOCK_BYTES", block_bytes)
    rng = np.random.default_rng(10)
    items = [made_up_text(rng, 20) for _ in range(6)]
    benchmark = spark.createDataFrame([(i // 2, t) for i, t in enumerate(items)], "item_id long, text string")
    table = documents(spark, [" and ".join(items[:4])])
    got = find_benchmark_passages(table.union(table), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 0), (0, 0), (0, 1), (0, 1)]


def test_quotes_from_within_long_items_are_found(spark):
    """Quotes of every length from 64 bytes on start at odd places and have as many edits as they may."""
    rng = np.random.default_rng(9)
    items = ["".join(rng.choice(list("abcdefghij"), n)) for n in (90, 227, 300, 700)]
    texts = []
    for n in range(64, 89):
        for item in items:
            start = int(rng.integers(0, (len(item) - n) // 2)) * 2 + 1
            quote = list(item[start:start + n])
            for k, place in enumerate(rng.choice(np.arange(1, n - 1), n // 20, replace=False)):
                quote[place] = ("", "x", quote[place] + "x")[k % 3]
            texts.append(f"{made_up_text(rng)} {''.join(quote)} {made_up_text(rng)}")
    texts += [f"{made_up_text(rng)} {item[33:83]} {made_up_text(rng)}" for item in items]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_benchmark_passages(documents(spark, texts), benchmark).collect()}
    assert got == {(i, i % len(items)) for i in range(len(texts) - len(items))}


def test_banded_alignment_counts_edits():
    text = b"xxxxthe quick brown fox"
    parts = [b"the quick", b"the quack", b"thequick"]
    longest = longest_quotes(parts, text, np.array([0, 0, 0]))
    assert longest[:, :2].tolist() == [[9, 9], [6, 9], [5, 8]]
    assert [row.index(len(part)) for row, part in zip(longest.tolist(), parts)] == [0, 1, 1]


def test_quality_counts():
    """Windows that repeat count all their words; a repeated line needs a word."""
    counts = text_counts("a b c d e f a b c d e\n\n\n#x\n#x \u00e9".encode())
    assert counts[:5] == (14, 16, 2, 0, 10)
    assert text_counts(b"same line\nsame line\n \n \n")[3] == 1


def test_quality_outliers_are_rejected(spark, odd, nothing):
    rng = np.random.default_rng(1)
    texts = [made_up_text(rng, int(n)) for n in rng.integers(20, 400, 150)] + ["|".join(made_up_text(rng) + "!!" for _ in range(3)).replace(" ", " ## ")] * 3
    kept = {r.doc_id: r.kept for r in judge_quality(documents(spark, texts)).collect()}
    assert [i for i in range(len(texts)) if not kept[i]] == [150, 151, 152]
    assert judge_quality(odd).count() == odd.count()
    assert judge_quality(nothing).count() == 0


def test_languages_on_unseen_texts(spark, odd, nothing):
    rng = np.random.default_rng(2)
    words = {"xx": "abcde", "yy": "vwxyz"}
    text = lambda letters: " ".join("".join(rng.choice(list(letters), 4)) for _ in range(30))
    labelled = documents(spark, [text("abcde") for _ in range(20)], "xx").union(documents(spark, [text("vwxyz") for _ in range(20)], "yy"))
    profiles = learn_profiles(labelled)
    unseen = documents(spark, [text(words["xx"]), text(words["yy"]), "123", None])
    got = {r.doc_id: r for r in identify_languages(unseen, profiles).collect()}
    assert [got[i].lang_pred for i in range(4)] == ["xx", "yy", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert identify_languages(odd, profiles).count() == odd.count()
    assert learn_profiles(nothing) == {} and identify_languages(odd, {}).filter("lang_pred = 'und'").count() == odd.count()


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(4)
    evidence, transitions, lengths = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([3, 0, 4])
    got, _ = chain_marginals(evidence, lengths, transitions)
    want, start = [], 0
    for n in lengths:
        total, ones = 0.0, np.zeros(n)
        for number in range(2 ** n if n else 0):
            tags = [number >> k & 1 for k in range(n)]
            weight = np.exp(sum(evidence[start + k] for k in range(n) if tags[k]) + sum(transitions[a, b] for a, b in zip(tags, tags[1:])))
            total, ones = total + weight, ones + weight * np.array(tags)
        want.extend(ones / total if n else [])
        start += n
    assert np.allclose(got, want)


def test_toxic_documents_and_their_words(spark, odd):
    """Made-up texts: the invented word stem marks toxic ones."""
    rng = np.random.default_rng(6)
    toxic = np.arange(120) % 3 == 0
    texts = [made_up_text(rng) + (" zorgling" * int(t) + " zorgs" * int(t and i % 2)) + " end" for i, t in enumerate(toxic)]
    model = train([t.encode() for t in texts], toxic)
    got = {r.doc_id: r for r in score_toxicity(documents(spark, ["\u00e9 zorglet, you", made_up_text(rng), None]), model).collect()}
    assert got[0].score >= 0.7 and [(s.start, s.end) for s in got[0].spans] == [(2, 10)]
    assert got[1].score < 0.7 and got[2].score < 0.7 and not got[2].spans
    assert score_toxicity(odd, model).filter("score BETWEEN 0 AND 1").count() == odd.count()


def test_secrets_by_pattern_and_by_format(spark, odd, nothing):
    """The credentials are made up for this test."""
    rng = np.random.default_rng(7)
    code = lambda letters, n: "".join(rng.choice(list(letters), n))
    key = lambda: code(string.ascii_uppercase, 3) + code(string.digits, 4) + code(string.ascii_lowercase, 12)
    texts = [f"\u00e9 word {made_up_text(rng, 5)} token: {key()} end" for _ in range(80)] + [f"plain {key()} text", "Password = short", None]
    texts += [f"an {code(string.ascii_lowercase, 20)} ordinary" for _ in range(900)]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(documents(spark, texts)).collect()}
    start = texts[0].index("token")
    assert got[0] == [("assign", start, start + 26)]
    assert got[80] == [("format", 6, 25)] and got[81] == got[82] == []
    assert not any(got[i] for i in range(83, len(texts)))
    assert find_secrets(odd).count() == odd.count() and find_secrets(nothing).count() == 0


def test_secrets_are_found_by_format_in_a_small_table(spark):
    """The credentials are made up for this test."""
    rng = np.random.default_rng(12)
    code = lambda letters, n: "".join(rng.choice(list(letters), n))
    key = lambda: code(string.ascii_uppercase, 3) + code(string.digits, 4) + code(string.ascii_lowercase, 12)
    texts = [f"token: {key()} end" for _ in range(40)] + [f"plain {key()} text"]
    texts += [f"an {code(string.ascii_lowercase, 20)} ordinary" for _ in range(12)]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(documents(spark, texts)).collect()}
    assert got[40] == [("format", 6, 25)] and not any(got[i] for i in range(41, len(texts)))


def test_automaton_prefers_its_own_format():
    automaton = FormatAutomaton(["A" * 4 + "0" * n for n in range(6, 12)] * 20)
    assert automaton.log_likelihood("AAAA0000000", 3) > automaton.log_likelihood("0000000AAAA", 3) + 10


def test_resampling_keeps_the_share_and_prefers_good_texts(spark, odd, nothing):
    rng = np.random.default_rng(8)
    good = [made_up_text(rng) for _ in range(40)]
    texts = good + ["junk ## " * 30 for _ in range(10)]
    table = documents(spark, texts).withColumn("text", F.concat("text", F.lit(" "), F.col("doc_id")))
    kept = [r.doc_id for r in resample(table, documents(spark, good), share=0.8).filter("kept").collect()]
    assert sorted(kept) == list(range(40))
    assert resample(odd, odd.limit(0)).count() == odd.count() and resample(nothing, nothing).count() == 0


def test_largest_rows_with_ties(spark):
    table = spark.range(30_000).select("id", (F.col("id") % 7).cast("double").alias("v"))
    kept = largest(table, "v", 5_000, ["id"]).filter("kept")
    assert kept.count() == 5_000
    assert kept.filter("v < 5").count() == 0


def test_budgets_go_to_siblings_first(spark, odd, nothing):
    """Source a2 is short, so a1 fills its share; domain b keeps half of the budget."""
    rows = [("a1", 60), ("a2", 5), ("b1", 100)]
    table = spark.createDataFrame([(100 * k + i, "w " * 10, s) for k, (s, n) in enumerate(rows) for i in range(n)], "doc_id long, text string, source string")
    levels = {"domain": F.substring("source", 1, 1), "source": F.col("source")}
    got = {r.source: r["count"] for r in mix_sources(table, levels, {}, share=0.5, max_epochs=1).groupBy("source").count().collect()}
    assert got["a2"] == 5 and 35 <= got["a1"] <= 37 and 40 <= got["b1"] <= 42
    more = mix_sources(table.filter("source = 'a2'"), levels, {}, share=2.4, max_epochs=4).groupBy("doc_id").count().collect()
    assert sorted(r["count"] for r in more) == [2, 2, 2, 3, 3]
    levels = {"language": F.col("lang"), "source": F.col("source")}
    assert mix_sources(odd, levels, {}, share=1.0).count() >= 1 and mix_sources(nothing, levels, {}).count() == 0


def test_url_rules_and_list(spark):
    urls = ["http://A.example.org/es/1?q", "https://www.bad.example.net/x/#t", "http://com/fr/", "no address", None, "http://fine.example.net", "x://notcom/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("bad.example.net/x",), ("bad.example.net/x",), (None,)], "url string")
    got = {r.page_id: tuple(r)[1:5] for r in filter_urls(pages, listed).collect()}
    assert got == {0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("www.bad.example.net", "/x/", None, "block"),
                   2: ("com", "/fr/", "com/fr/", "allow"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
                   5: ("fine.example.net", "", None, "allow"), 6: ("notcom", "/fr/", None, "allow")}
    assert filter_urls(pages, listed.limit(0)).count() == len(urls)
