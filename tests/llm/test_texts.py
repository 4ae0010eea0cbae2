"""Text operators against brute force and exact round trips, on small made-up rows."""

import os
import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chanscope.llm import language_id, mixing, near_duplicates, packing, personal_data, repeated_passages, token_counts
from chanscope.llm.bpe import default_ranks_path, encoder
from chanscope.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, size int, kept string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: nulls, empty and long texts, repeated rows, columns named like results."""
    rng = random.Random(4)
    words = ["river", "stone", "Lamp", "über", "日本", "a", "of", "green,", "night.", "\n", "x1"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base = prose(200)
    rows = [(1, None, None, None, 0, "x"), (2, "", "en", "b", 0, None), (3, "  \t ", "en", "b", 0, None),
            (4, "one", "en", None, 1, None), (4, "one", "en", None, 1, None), (5, prose(9000), "de", "a", 2, None),
            (6, "z" * 30000, None, "a", 2, None), (None, "no id here", "en", "b", 1, None)]
    rows += [(10 + i, base + (f" end {i}" if i % 3 else ""), "en", "abc"[i % 3], 1, None) for i in range(12)]
    rows += [(40 + i, prose(rng.randrange(1, 120)), "de", "abc"[i % 3], 1, None) for i in range(40)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


OPERATORS = [token_counts.count_tokens, packing.pack_documents, repeated_passages.remove_repeated_passages,
             personal_data.mask_personal_data, mixing.mix_documents, near_duplicates.near_duplicates,
             near_duplicates.one_of_each_group, lambda docs: language_id.with_language(docs, language_id.train_on(docs))]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_table_gives_no_rows(no_docs, operator):
    assert operator(no_docs).count() == 0


def test_ids_are_those_of_the_tokenizer(odd, spark):
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [r["text"] or "" for r in read_table(spark, odd, "documents").select("text").limit(100).collect()]
    texts += ["a  b   c \n d\n\n e", " x", "x ", "\t a b", "it's don't  I'LL", "a b\x1cd e  f", "<|endoftext|> a", "a b <|endoftext|><|endoftext|>c  d", "x" * 5000]
    for text in texts:
        ids = encoder(default_ranks_path()).encode(text)
        assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == exact.encode(
            text, add_special_tokens=False).ids


def test_sequences_hold_every_piece_without_gaps(odd_docs):
    rows = packing.pack_documents(odd_docs, capacity=64).collect()
    sequences, documents = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        documents.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= 1.02 * total / 64 + 2
    ids = encoder(default_ranks_path()).encode
    for row in odd_docs.where("doc_id <> 4 or doc_id is null").collect():
        end = 0
        for start, length in sorted(documents[row["doc_id"]]):
            assert start == end and (length == 64 or start == 0)
            end += length
        assert end == len(ids(row["text"] or "")) // 4 + 1


def test_token_counts_equal_a_search_over_all_splits(odd_docs):
    counts = token_counts.word_counts(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def tokens(word):
        @cache
        def best(end):
            if not end:
                return 0.0, 0
            found = [(best(s)[0] + counts.scores[word[s:end]], best(s)[1] - 1) for s in range(end) if word[s:end] in counts.scores]
            if word[end - 1] not in counts.scores:
                size = len(word[end - 1].encode())
                found.append((best(end - 1)[0] + size * counts.byte_score, best(end - 1)[1] - size))
            return max(found)
        return -best(len(word))[1]

    short = odd_docs.where("length(text) < 700 or text is null")
    expected = sorted(((r["doc_id"] or 0), sum(tokens("▁" + w) for w in (r["text"] or "").split())) for r in short.collect())
    assert sorted(((r["doc_id"] or 0), r["n_tokens"]) for r in token_counts.count_tokens(short).collect()) == expected


def test_languages_of_held_out_documents(spark, sf001):
    languages = {r["doc_id"]: r["lang"] for r in read_table(spark, sf001, "documents").collect()}
    found = [r for r in language_id.predicted_languages(spark, sf001).collect() if r["held_out"] and languages[r["doc_id"]]]
    assert len(found) > 100
    assert sum(r["lang_pred"] == languages[r["doc_id"]] for r in found) >= 0.95 * len(found)


def test_columns_named_like_internal_ones_stay(odd_docs):
    docs = odd_docs.withColumns({name: F.lit(name) for name in ("_size", "_row", "row", "times", "rows")})
    for result in (language_id.with_language(docs, language_id.train_on(docs)), near_duplicates.one_of_each_group(docs),
                   mixing.mix_documents(docs)):
        row = result.first()
        assert all(row[name] == name for name in ("_size", "_row", "row", "times", "rows"))


def test_texts_without_letters_are_undetermined(odd_docs):
    rows = language_id.with_language(odd_docs, language_id.train_on(odd_docs)).collect()
    assert {r["lang_pred"] for r in rows if r["doc_id"] in (1, 2, 3)} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in rows) and len(rows) == odd_docs.count()


def test_sources_reach_their_targets(spark, sf001):
    rows = mixing.mixed_words(spark, sf001).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mixed_words(spark, sf001).collect()))
    taken = {}
    for r in rows:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source_size"], r["target"]] = taken.get((r["source_size"], r["target"]), 0) + r["taken"]
    for (size, target), words in taken.items():
        assert abs(words - target) <= 0.05 * target and target <= 2 * size
    sizes = {key[0] for key in taken}
    assert sum(t for _, t in taken) == pytest.approx(1.5 * sum(sizes))


def test_personal_data_patterns_match_python(spark):
    """Invented addresses and numbers; the card number is a published test number."""
    texts = [None, "", "mail a.b@x.org, c@d@e.com and 1.2.3.4.5 or 300.1.1.1", "call +49 (30) 123-4567. 4111 1111 1111 1111",
             "é+1 234 567 890x 4111111111111112", "a@b.co_x@d.com " * 50, "1" * 20000, "a" * 20000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    simple = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
              "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rows = {r["row"]["doc_id"]: r["base"] for r in personal_data.find_personal_data(docs).collect()}
    for number, text in enumerate(texts[:6]):
        expected = sorted((m.start(), m.end(), kind) for kind, pattern in simple.items() for m in re.finditer(pattern, text or "")
                          if kind == "email" or kind == "ip" and all(int(x) < 256 for x in m[0].split("."))
                          or kind == "phone" and 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15)
        assert sorted((s["start"], s["end"], s["kind"]) for s in rows[number] if s["kind"] != "card") == expected
    assert [s["value"] for s in rows[3] if s["kind"] == "card"] == ["4111 1111 1111 1111"]


def test_words_that_give_a_value_away_are_masked(spark):
    """Made-up sentences in which one invented name always stands beside one invented address."""
    rows = [(i, f"number {i} from Zanzo writes as zz@mail.example each day number {i * 7}") for i in range(6)]
    rows += [(10 + i, f"number {i} writes from home each day") for i in range(60)]
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Zanzo" not in masked[i] and "<EMAIL>" in masked[i] and "number" in masked[i] for i in range(6))
    assert masked[12] == "number 2 writes from home each day"


def test_revealing_words_are_masked_wherever_they_stand(spark):
    """Made-up sentences: an invented name opens or ends texts with an invented address, and stands alone elsewhere."""
    rows = [(i, f"Zanzo: zz@mail.example İ {i} " + "writes from home each day " * 4 + "as ZANZO, not Zanzoni") for i in range(3)]
    rows += [(3 + i, f"each day {i} zz@mail.example Zanzo") for i in range(3)] + [(6, "from home writes Zanzo each day")]
    rows += [(10 + i, f"number {i} writes from home each day as not Zanzoni") for i in range(60)]
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert masked[1] == "<TERM>: <EMAIL> İ 1 " + "writes from home each day " * 4 + "as <TERM>, not Zanzoni"
    assert masked[4] == "each day 1 <EMAIL> <TERM>"
    assert masked[6] == "from home writes <TERM> each day"
    assert masked[12] == rows[9][1]


def test_words_cut_by_the_surroundings_do_not_count(spark):
    """Made-up text around an invented address."""
    text = "start" + "x" * 50 + " near a@b.example next " + "y" * 60
    near = personal_data.nearby_words(F.col("text"), personal_data.protected_values(F.col("text")))
    assert spark.createDataFrame([(text,)], "text string").select(near["words"][0]).first()[0] == ["near", "next"]


def test_only_the_first_copy_of_a_passage_stays(spark):
    passage = "The old mill stood near a quiet river bend. Nobody had worked in it for many long years. Birds lived there."
    own = lambda i: " ".join(f"word{i}x{k}" for k in range(20)) + "."
    docs = spark.createDataFrame([(3, f"{own(3)} {passage} {own(4)}"), (1, f"{own(1)} and {passage} {own(2)}"),
                                  (2, own(5)), (7, None), (8, "")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert passage in rows[1]["text"] and rows[1]["removed"] == 0
    assert rows[3]["text"] == f"{own(3)} {own(4)}"
    assert (rows[2]["text"], rows[7]["text"], rows[8]["text"]) == (own(5), None, "")


def test_removed_passages_equal_a_search_through_all_runs(spark):
    """Made-up prose that shares passages, with a repeated row, rows without an id and a long text."""
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice(["of", "Then", f"w{rng.randrange(400)}.", f"w{rng.randrange(4000)}"]) for _ in range(n))
    shared = [prose(rng.randrange(20, 90)) for _ in range(6)]
    texts = [" ".join(part for _ in range(rng.randrange(1, 5)) for part in (prose(30), rng.choice(shared))) for _ in range(60)]
    rows = [(i if i % 9 else None, text) for i, text in enumerate(texts)] + [(5, texts[5]), (5, texts[6])]
    rows += [(99, " ".join(prose(40) + rng.choice(shared) for _ in range(600))), (100, None), (100, None)]
    first, found = {}, {}
    documents = sorted(set(row for row in rows if row[1]), key=lambda row: (row[0] is not None, row[0] or 0))
    without_id = {text for doc_id, text in documents if doc_id is None}
    for doc_id, text in documents:
        for start, end, fingerprint in zip(*repeated_passages.runs(text)):
            if first.setdefault(fingerprint, (doc_id, text, start)) != (doc_id, text, start):
                found.setdefault((doc_id, text), set()).add((start, end))
    expected = {row: repeated_passages.without(row[1], *zip(*found[row])) if row in found else row[1] for row in documents}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert len(got) == len(rows)
    # Texts that share an id, or have none, have no given order among themselves.
    settled = [(doc_id, expected[doc_id, text]) for doc_id, text in rows if text and doc_id not in (None, 5)]
    assert without_id and sorted(settled) == sorted((r["doc_id"], r["text"]) for r in got if r["text"] is not None and r["doc_id"] not in (None, 5))


def test_repeats_within_long_sentences_are_removed(spark):
    """Made-up words without full stops or capitals: a passage in two texts, and copies of a text of one sentence."""
    passage = " ".join(f"p{k * k}" for k in range(60))
    own = lambda i: " ".join(f"word{i}x{k}" for k in range(20))
    sentence = " ".join(f"s{k}" for k in range(repeated_passages.WORDS)) + "."
    docs = spark.createDataFrame([(1, f"{own(1)} {passage} {own(2)}"), (2, f"{own(3)} {passage} {own(4)}"), (3, passage),
                                  (4, sentence), (5, sentence), (6, own(5))], "doc_id long, text string")
    rows = {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert (rows[1], rows[4], rows[5], rows[6]) == (docs.first()["text"], sentence, "", own(5))
    assert rows[2].startswith(own(3)) and rows[2].endswith(own(4)) and len(rows[2].split()) <= 40 + 32
    assert rows[3] == "" or len(rows[3].split()) <= 32


def test_copies_of_47_words_share_a_run_wherever_they_stand():
    """Made-up words, some of them frequent."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(["of", "a", f"w{rng.randrange(50)}", f"w{rng.randrange(5000)}"]) for _ in range(n))
    for _ in range(2000):
        passage = prose(47)
        one, other = (set(repeated_passages.runs(f"{prose(rng.randrange(30))} {passage} {prose(rng.randrange(30))}")[2])
                      for _ in range(2))
        assert one & other


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(odd_docs, words, percent):
    def shingles(text):
        found = (text or "").encode().lower().split()
        return {tuple(found[i:i + words]) for i in range(max(len(found) - words, 0) + 1)} if found else set()

    sets = {r["doc_id"]: shingles(r["text"]) for r in odd_docs.where("doc_id is not null").collect()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    rows = [r for r in near_duplicates.near_duplicates(odd_docs, words, percent).collect() if r["doc_id"] is not None]
    assert {r["doc_id"]: r["component_id"] for r in rows} == component
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in rows)


def test_each_text_is_kept_or_dropped_by_itself(spark):
    """Made-up texts that share a doc_id or have none."""
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [(1, text("a")), (2, text("a") + " end"), (2, text("b")), (None, text("a") + " more"), (None, text("c")),
            (None, text("c") + " end"), (None, text("d")), (3, text("d")), (4, None), (4, None), (5, "")]
    kept = near_duplicates.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    without_id = [r["text"] for r in kept if r["doc_id"] is None]
    assert len(without_id) == 1 and without_id[0].startswith(text("c"))
    assert sorted((r["doc_id"], r["text"] or "") for r in kept if r["doc_id"]) == [
        (1, text("a")), (2, text("b")), (3, text("d")), (4, ""), (5, "")]


def test_stages_keep_the_columns_of_documents(spark, odd):
    docs = read_table(spark, odd, "documents").limit(300)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd)
        assert docs.count() > 0
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
