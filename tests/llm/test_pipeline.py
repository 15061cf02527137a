"""The corpus pipeline as a whole, and columns whose names clash with those used inside.  All texts are made up."""

import time

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tallyfold.llm.decontamination import ItemIndex, find_quotes
from tallyfold.llm.language_id import identify_languages, learn_profiles
from tallyfold.llm.mixing import mix_sources

CLASHING = ["last", "full_epochs", "mix_position", "text_hash", "known_id", "no_id", "document", "n_dropped", "n_lines", "budget", "kept"]


def sentences(rng, words):
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(words))


def clashing(documents):
    """``documents`` with columns that hold their own name and the row's id."""
    return documents.withColumns({c: F.concat(F.lit(c), F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))) for c in CLASHING})


def assert_unchanged(rows):
    for row in rows:
        assert [row[c] for c in CLASHING] == [c + str("-" if row.doc_id is None else row.doc_id) for c in CLASHING]


def test_every_stage_takes_effect_and_leaves_other_columns(spark, tmp_path):
    rng = np.random.default_rng(2)
    question = sentences(rng, 40)
    clean = [f"{sentences(rng, 60)}.\n{sentences(rng, 60)}." for _ in range(80)]
    shared = "a line that two documents have"
    texts = clean + [clean[0], clean[1].replace("\n", " more\n") + " more", f"{clean[2][::-1]} {question}", "too short", None, "",
                     f"{sentences(rng, 60)}\n{shared}", f"{sentences(rng, 60)}\n{shared}", "many many many " * 100]
    rows = [(i, t, "en", "web-01", len(t or "")) for i, t in enumerate(texts)] + [(0, clean[0], "en", "web-01", len(clean[0]))]
    documents = clashing(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, str(tmp_path)))
        assert kept.columns == documents.columns
        assert_unchanged(kept.collect())
        left.append(sorted(r.doc_id for r in kept.collect()))
    n = len(clean)
    quality, lines, alike, clean_ones = left
    assert not {n + 3, n + 4, n + 5, n + 8} & set(quality) and {n, n + 1, n + 2, n + 6, n + 7} <= set(quality)
    assert kept.filter(F.col("text").contains(shared)).count() == 1
    assert n not in lines and n + 1 in lines
    assert len(set(alike)) == len(alike) and n + 1 not in alike
    assert set(alike) - set(clean_ones) == {n + 2}
    assert set(clean_ones) >= set(quality) & set(range(n))
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert_unchanged(mixed)
    assert mixed and {r.doc_id for r in mixed} <= set(clean_ones) and all(r.epoch >= 1 for r in mixed)


def test_mixing_leaves_other_columns(spark):
    documents = clashing(spark.createDataFrame([(i, "some words here", "ab"[i % 2]) for i in range(40)] + [(None, None, None)],
                                               "doc_id long, text string, source string"))
    mixed = mix_sources(documents, {"source": F.col("source")}, {"source": {"a": 3}}).collect()
    assert_unchanged(mixed)
    assert sum(r.source == "a" for r in mixed) > 2 * sum(r.source == "b" for r in mixed) > 0


def test_languages_are_learned_from_repeated_texts(spark):
    texts = {"en": "the weather was fine and they went there with the others", "de": "das wetter war gut und sie gingen dort hin mit den anderen"}
    copies = spark.range(30_000).select(F.explode(F.create_map(*(F.lit(x) for pair in texts.items() for x in pair))).alias("lang", "text"))
    profiles = learn_profiles(copies, 100)
    assert set(profiles) == set(texts)
    asked = spark.createDataFrame([(1, "they were there with the weather"), (2, "sie gingen und das war gut")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(asked, profiles).collect()} == {1: "en", 2: "de"}


def test_a_phrase_of_many_items_costs_little_and_hides_no_quote():
    rng = np.random.default_rng(4)
    phrase = "which of these answers is the right one here "
    items = [(i, (phrase + sentences(rng, 30)).encode()) for i in range(100)]
    index = ItemIndex.build(items)
    held, least = index.gram_filter(), index.least_quotes()
    repeated = (phrase * 1_100).encode()
    start = time.process_time()
    assert find_quotes(repeated, index, held, least) == {}
    assert time.process_time() - start < 2
    assert find_quotes(repeated + items[7][1][30:110] + b" " + repeated, index, held, least) == {7: 0}
