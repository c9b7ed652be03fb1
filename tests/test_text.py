"""Hand-traced cases for text normalisation, tokens, sentences, lemmas and cleaning."""

from collections import Counter

from pyspark.sql import functions as F

from tessera.functions.text import normalize_for_stats, sentence_pieces, split_spaces, stem_suffixes, word_tokens
from tessera.operators import corpus_stats as cs
from tessera.operators import sentences as st


def one_column(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_normalise_and_split_keep_periods_and_drop_breaks(spark):
    df = one_column(spark, ["The cat sat.", "The dog,  the cat", "the\nend 42", "A well-known café", None])
    rows = df.select(split_spaces(normalize_for_stats("s")).alias("t")).collect()
    assert [r.t for r in rows] == [
        ["the", "cat", "sat."], ["the", "dog", "the", "cat"], ["theend"], ["a", "well-known", "caf"], []]


def test_stop_words_are_strict_and_shrink_with_the_threshold(spark):
    docs = spark.createDataFrame(
        [("d0", "The cat sat."), ("d1", "The dog,  the cat"), ("d2", "the\nend 42"), ("d3", "A well-known café")],
        "path string, body string")
    tok = cs.token_arrays(docs)
    freq = cs.document_frequency(tok)
    ndoc = cs.document_count(tok)
    assert {r.token: r.df for r in freq.collect()}["the"] == 2
    assert cs.stopwords_by_df(freq, ndoc, 50).count() == 0
    assert {r.token for r in cs.stopwords_by_df(freq, ndoc, 40).collect()} == {"the", "cat"}
    sweep = cs.threshold_sweep(freq, ndoc, [20, 40, 60]).collect()
    by_pct = {p: {r.token for r in sweep if r.pct == p} for p in (20, 40, 60)}
    assert by_pct[60] <= by_pct[40] <= by_pct[20]
    tf = cs.term_frequency(tok)
    assert tf.agg(F.sum("tf")).first()[0] == tok.select(F.sum(F.size("tokens"))).first()[0]


def test_terms_are_counted_inside_each_document(spark, capsys):
    bodies = {"a": "to be or not to be", "b": "", "c": "be", "d": None, "e": "x " * 500 + "be"}
    docs = spark.createDataFrame(list(bodies.items()), "path string, body string")
    counts = cs.term_frequency(cs.token_arrays(docs))
    expected = {(path, *item) for path, body in bodies.items() for item in Counter((body or "").split()).items()}
    rows = [tuple(row) for row in counts.select("path", "token", "tf").collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    # A grouping by path and token would hold the counts of all documents of a task at once.
    counts.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_word_tokens_follow_the_first_matching_form(spark):
    df = one_column(spark, ["room's 10:30 well-known e.g. #tag (word)", "’s café 3.5 x"])
    rows = df.select(word_tokens("s").alias("t")).collect()
    assert rows[0].t == ["room", "'s", "10:30", "well-known", "e.g", ".", "#tag", "(", "word", ")"]
    assert rows[1].t == ["’", "s", "café", "3.5", "x"]


def test_sentences_split_after_marks_followed_by_space(spark):
    df = one_column(spark, ["  Sentence one. Sentence two!\n\nThree?No split 3.5 e.g. this  ", "", None, "tail"])
    rows = df.select(sentence_pieces("s").alias("p")).collect()
    assert rows[0].p == ["Sentence one.", "Sentence two!", "Three?No split 3.5 e.g.", "this"]
    assert rows[1].p == [] and rows[2].p == [] and rows[3].p == ["tail"]


def test_stems_strip_ing_then_ed_without_a_length_guard(spark):
    df = one_column(spark, ["walking", "walked", "king", "needing", "ing", "bed", "Walking"])
    assert [r.x for r in df.select(stem_suffixes("s").alias("x")).collect()] == [
        "walk", "walk", "k", "ne", "", "b", "Walk"]


def test_lemmas_take_the_smallest_candidate_and_ignore_case(spark):
    forms = spark.createDataFrame(
        [("was", "VERB", "be"), ("Left", "VERB", "leave"), ("left", "ADJ", "left"), ("left", "VERB", "leave")],
        "form string, pos string, lemma string")
    tokens = spark.createDataFrame([("p", 0, 0, "Was"), ("p", 0, 1, "LEFT"), ("p", 0, 2, "Zebra")],
                                   "path string, sent_id int, pos int, token string")
    out = st.lemmatize(tokens, st.lemma_dictionary(forms)).orderBy("pos").collect()
    assert [r.lemma for r in out] == ["be", "leave", "zebra"]


def _lemma_rows(spark, sentences):
    rows = []
    for sid, lemmas in enumerate(sentences):
        rows += [("p", sid, i, lem) for i, lem in enumerate(lemmas)]
    return spark.createDataFrame(rows, "path string, sent_id int, pos int, lemma string")


def test_cleaning_drops_stop_words_markers_and_numeric_sentences(spark):
    stop = spark.createDataFrame([("the",), (".",)], "token string")
    cases = [["the", "dog", "run", "."], ["meet", "10:30", "today"], ["room", "101"], ["the", "."],
             ["pay", "$", "cash"], ["#topic", "well-known"]]
    marked = st.mark_stopwords(_lemma_rows(spark, cases), stop)
    assembled = {r.sent_id: r.sentence for r in st.assemble_sentences(marked).collect()}
    assert assembled == {0: "dog run", 1: "meet today", 2: "room 101", 3: "", 4: "pay $ cash", 5: "well-known"}
    cleaned = st.drop_blank(st.strip_non_letters(st.drop_empty_or_numeric(st.assemble_sentences(marked))))
    assert {r.sent_id: r.sentence for r in cleaned.collect()} == {
        0: "dog run", 1: "meet today", 4: "pay  cash", 5: "well-known"}


def test_long_sentences_are_dropped_at_one_hundred_tokens(spark):
    sents = spark.createDataFrame([("p", 0, " ".join(["dog"] * 99)), ("p", 1, " ".join(["dog"] * 100))],
                                  "path string, sent_id int, sentence string")
    tok = st.sentence_tokens(sents)
    assert [r.sent_id for r in st.drop_long_sentences(tok).collect()] == [0]
    assert {r.sent_id for r in st.token_rows(tok, max_tokens=100).collect()} == {0}


def test_word_list_entries_strip_brackets_and_keep_case(spark):
    lines = spark.createDataFrame(
        [("l", 1, "[[the]]"), ("l", 2, "[]"), ("l", 3, "  [for] "), ("l", 3, "  [for] "), ("l", 4, "[THE]"),
         ("l", 5, "   "), ("b", 1, "the")],
        "list_name string, line_no int, line string")
    entries = sorted((r.list_name, r.line_no, r.token) for r in st.word_list_entries(lines).collect())
    assert entries == [("b", 1, "the"), ("l", 1, "the"), ("l", 3, "for"), ("l", 4, "THE")]
    union = {r.token for r in st.stopword_union(st.word_list_entries(lines), ["l", "b"]).collect()}
    assert union == {"the", "for", "THE"}


def test_sample_depends_only_on_keys_and_seed(spark):
    rows = spark.range(20000).select(F.lit("p").alias("path"), F.col("id").cast("int").alias("sent_id"))
    a = {r.sent_id for r in st.sample_rows(rows, 0.01, 10).collect()}
    b = {r.sent_id for r in st.sample_rows(rows.repartition(7), 0.01, 10).collect()}
    assert a == b
    assert abs(len(a) - 200) <= 4 * (20000 * 0.01 * 0.99) ** 0.5 + 1


def test_a_chain_of_any_length_is_one_token(spark):
    from tessera.functions.patterns import WORD_TOKEN

    chain = "-".join(["a"] * 100_000)
    rows = spark.createDataFrame([(f"{chain} b-c. 10:30",)], "text string")
    found = rows.select(F.regexp_extract_all("text", F.lit(WORD_TOKEN), F.lit(0)).alias("t")).first()["t"]
    assert found == [chain, "b-c", ".", "10:30"]
