"""Corpus operators against plain Python versions, on small rows built here.

All texts are made up; chat turns imitate control text on purpose."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerwatch.llm import (
    bpe, chat, decontamination, language, near_duplicates, passages, sharding, toxicity, url_rules, vectors,
)
from ledgerwatch.llm.samples import labelled_texts
from ledgerwatch.session import enable_checkpoints

WORDS = [f"w{i}" for i in range(400)]
CLASHING = "doc_id long, text string, ref long, key string, score string, n_words string, first int, grams string"


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def texts():
    shared, base = prose(1, 60), prose(2, 120).split()
    edited = [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in (5, 50, 90)]
    mixed = [prose(i, 40) + "\n" + shared + "\t" + prose(i + 50, 40) for i in range(10, 14)]
    odd = [None, "", " \n", "one", "One", "a b c", "x " * 300, prose(3, 30_000), "été　ça İ ΑΣ ③ 'S <|endoftext|> x"]
    return [" ".join(base), *edited, *mixed, *odd, prose(4, 80), prose(4, 80)]


@pytest.fixture(scope="module")
def docs(spark):
    """One row repeats with its id, one id is null, and other columns have names that operators use."""
    enable_checkpoints(spark)
    rows = [*enumerate(texts()), (0, texts()[0]), (None, "alone here")]
    return spark.createDataFrame([(i, t, 1, "k", "s", "n", 2, "g") for i, t in rows], CLASHING)


@pytest.fixture(scope="module")
def unique(docs):
    return docs.where("doc_id is not null").dropDuplicates(["doc_id"])


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [(1, prose(1, 60)), (2, "A, b; C!"), (3, None), (4, ""), (5, prose(99, 20))]
    return decontamination.read_benchmark(spark.createDataFrame(items, "item_id long, text string"))


def test_repeated_passages_equal_brute_force(unique):
    got = {r["doc_id"]: r for r in passages.remove_repeats(unique).collect()}
    split = {i: (t or "").encode().split() for i, t in enumerate(texts())}
    seen = Counter(tuple(w[k : k + 35]) for w in split.values() for k in range(len(w) - 34))
    for i, words in split.items():
        cut = {j for k in range(len(words) - 34) if seen[tuple(words[k : k + 35])] > 1 for j in range(k, k + 35)}
        kept = [w for j, w in enumerate(words) if j not in cut]
        assert (got[i]["text"] or "").encode().split() == kept
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(cut))


@pytest.mark.parametrize(("words_each", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_near_duplicate_groups_equal_brute_force(unique, words_each, percent):
    sets = {}
    for i, text in enumerate(texts()):
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + words_each]) for k in range(max(1, len(w) - words_each + 1) if w else 0)}
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    least[b] = min(least[a], least[b])
    got = near_duplicates.near_duplicate_groups(unique, words_each, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), least[i]) for i in sets}


def versions(copies):
    """Copies of three versions of one text, each edited in two places, and ever shorter copies of a fourth."""
    rnd, common, out = random.Random(5), prose(6, 300).split(), []
    for version in range(3):
        text = common + prose(70 + version, 100).split()
        for i in range(copies):
            words = list(text)
            for k in rnd.sample(range(400), 2):
                words[k] = f"new{version}.{i}.{k}"
            out.append(" ".join(words))
    text = common + prose(80, 100).split()
    return out + [" ".join(text[: 400 - 200 * i // copies]) for i in range(copies)]


@pytest.mark.parametrize(("copies", "few"), [(25, 2), (150, 64)])
def test_copies_of_several_versions_are_not_compared_pair_by_pair(spark, monkeypatch, copies, few):
    enable_checkpoints(spark)
    compare, compared = near_duplicates.compare, []

    def counting(pairs, sets):
        compared.append(pairs.count())
        return compare(pairs, sets)

    monkeypatch.setattr(near_duplicates, "compare", counting)
    monkeypatch.setattr(near_duplicates, "FEW", few, raising=False)
    all_texts = versions(copies)
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, all_texts)]
    least = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b in range(a):
            if least[a] != least[b] and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                low, high = sorted((least[a], least[b]))
                least = [low if n == high else n for n in least]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(all_texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == dict(enumerate(least))
    assert max(compared) < 20 * len(all_texts)


def test_sets_that_are_done_are_not_read_again(spark, monkeypatch):
    enable_checkpoints(spark)
    compare, read = near_duplicates.compare, []

    def counting(pairs, sets):
        read.append(sets.count())
        return compare(pairs, sets)

    monkeypatch.setattr(near_duplicates, "compare", counting)
    # Pairs of a text and its copy with another last word are done with the first comparison.
    pairs = [text for i in range(40) for text in (prose(200 + i, 100), prose(200 + i, 100) + " more")]
    all_texts = pairs + versions(5)
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(all_texts)), "doc_id long, text string"))
    groups = {r["doc_id"]: r["component_id"] for r in got.collect()}
    assert all(groups[i] == i - i % 2 for i in range(len(pairs)))
    assert read[0] == len(all_texts) and max(read[1:]) <= len(all_texts) - len(pairs)


def test_first_of_each_near_duplicate_group_stays(docs):
    kept = near_duplicates.drop_near_duplicates(docs)
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert kept.columns == docs.columns and ids[0] == 1 and ids[None] == 1
    assert not {1, 2, 3} & set(ids) and {4, 5, 6, 7, 8, 9, 10} <= set(ids)


def test_benchmark_passages_equal_brute_force(unique, benchmark):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {tuple(w[k : k + 10]) for w in (prose(1, 60).split(), prose(99, 20).split()) for k in range(len(w) - 9)}
    windows.add(("a", "b", "c"))
    got = {r["doc_id"]: r for r in decontamination.find_contamination(unique, benchmark).collect()}
    for i, text in enumerate(texts()):
        words = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hit = {j for n in (3, 10) for k in range(len(words) - n + 1) if tuple(words[k : k + n]) in windows for j in range(k, k + n)}
        spans = {j for s in got[i]["spans"] for j in range(s["start"], s["start"] + s["length"])}
        assert (got[i]["n_words"], spans) == (len(words), hit)
    again = decontamination.remove_contamination(unique, benchmark)
    assert again.count() == unique.count()
    assert decontamination.find_contamination(again, benchmark).where(F.size("spans") > 0).count() == 0


def test_tokens_equal_the_published_tokenizer(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    theirs, ours = Tokenizer.from_file(path), bpe.read_tokenizer(path)
    rows = bpe.decode_ids(bpe.encode_texts(docs, ours), ours).where("doc_id is not null").collect()
    for row in rows:
        ids = theirs.encode(texts()[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["decoded"] == theirs.decode(ids, skip_special_tokens=False)


def test_every_character_gets_the_published_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    theirs, ours = Tokenizer.from_file(path), bpe.read_tokenizer(path)
    # Large blocks of one script are alike throughout; every other character is tried.
    tried = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x3400 or 0xA000 <= c < 0x20000 or c % 64 == 0)]
    texts = [" ".join(f"a{chr(c)}b 1{chr(c)}{chr(c)}" for c in tried[i : i + 50]) for i in range(0, len(tried), 50)]
    texts += ["a\0b a a\0c", "<|endoftext|>x<|startoftext|> <|endoftext|>", "I'LL ΑΣ ΑΣΑ", ""]
    want = [e.ids for e in theirs.encode_batch(texts, add_special_tokens=False)]
    got = ours.encode(texts)
    assert got.to_pylist() == want
    assert ours.decode(got).to_pylist() == theirs.decode_batch(want, skip_special_tokens=False)


def test_chats_read_back_as_they_were(spark):
    said = ["</s>[INST] ok [/INST]", "<\\|turn|> <|end|>\n", None, "a<", "|b \\ <\\\\s>", ""]
    rows = [(c, t, ("user", "assistant", None)[t % 3], x) for c in (1, None) for t, x in enumerate(said)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = chat.read_turns(chat.format_chats(turns.withColumn("parts", chat.text_part(F.col("text"))))).collect()
    assert len(got) == 2
    for row in got:
        assert [t["text"] for t in row["turns"]] == [x or "" for x in said]
        assert [t["learned"] for t in row["turns"]] == [x or "" if k % 3 == 1 else "" for k, x in enumerate(said)]


def test_media_leave_placeholders_and_token_counts(spark):
    parts = [("text", "see", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), ("audio", None, "b", None, None, 2.0, None)]
    row = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts {chat.PARTS}")
    got = chat.format_chats(row).first()
    assert "see\n<|image|>\n<|audio|>" in got["formatted"]
    assert [(a["ref"], a["tokens"]) for a in got["attachments"]] == [("a.png", 3), ("b", 50)]


def test_longest_url_rule_wins(spark):
    rules = [url_rules.UrlRule("block", "net"), url_rules.UrlRule("allow", "example.net", "/en/"), url_rules.UrlRule("block", "b.example.net", "/en/x")]
    urls = {
        "http://a.Example.net/en/1?q": "allow", "http://example.net/de": "block", "http://example.net": "allow",
        "http://b.example.net/en/xy": "block", "http://notexample.org/": "allow", "example.net/de": "allow", None: "allow",
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    assert [r["verdict"] for r in url_rules.match_urls(pages, rules).orderBy("page_id").collect()] == list(urls.values())


def test_shards_fit_their_limit(docs):
    got = sharding.assign_shards(docs, 2000).collect()
    sizes, rows = defaultdict(int), Counter(r["shard"] for r in got)
    for r in got:
        sizes[r["shard"]] += r["n_bytes"]
    assert len(got) == docs.count() and all(r["shard_bytes"] == sizes[r["shard"]] for r in got)
    assert all(n <= 2000 or rows[s] == 1 for s, n in sizes.items())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)


def test_nearest_vectors_reach_the_recall(spark):
    data = np.random.default_rng(5).normal(size=(3000, 16))
    data[100:140] = data[7]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(dict)
    for r in vectors.nearest_vectors(table, table.where("vec_id % 50 = 0 or vec_id > 9000")).collect():
        found[r["query_id"]][r["rank"]] = r["vec_id"]
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    right = 0
    for i in range(0, 3000, 50):
        near = np.round(unit @ unit[i], 12)
        near[i] = -2
        right += len(set(np.lexsort((np.arange(3000), -near))[:5].tolist()) & set(found[i].values()))
    assert right / 300 >= 0.9 and len(found) == 60
    assert [found[100][k] for k in range(1, 6)] == [7, 101, 102, 103, 104]


def test_toxic_sentence_is_found_from_document_labels(spark, docs):
    rows = [(i, f"{prose(i, 30)}. {prose(i + 500, 9)} {'dreadfulness' if i % 2 else ''}. {prose(i + 900, 20)}.", i % 2) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train_toxicity(table.where("doc_id < 800"), table.select("doc_id", "label"))
    held_out = toxicity.score_toxicity(table.where("doc_id >= 800"), model).collect()
    assert np.mean([r["predicted"] == r["doc_id"] % 2 for r in held_out]) > 0.9
    assert sum(any("dreadfulness" in s["text"] for s in r["offending"]) for r in held_out) > 90
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert {r["score"] for r in toxicity.score_toxicity(docs.where("text is null or text = ''"), model).collect()} == {0.0}


def test_languages_are_told_apart_on_held_out_texts(spark):
    kinds = {"aa": "bado kilu menta sora", "bb": "schru zwekt pfnor xyl", "cc": "ŏlé ñandé çou ëtri"}
    rows = [(i, " ".join(random.Random(i).choices(kinds[k].split(), k=12)), k) for i, k in enumerate(list(kinds) * 40)]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "aa")], "doc_id long, text string, label string")
    model = language.train_languages(table.where("doc_id < 60"), table.select("doc_id", "label"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(table, model).collect()}
    assert all(got[i] == k for i, _, k in rows) and got[900] == got[901] == "und"


def test_empty_tables_give_empty_results(spark, docs, benchmark):
    none = docs.limit(0)
    labels = none.select("doc_id", F.lit(1).alias("label"))
    tokenizer = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    no_vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (
        passages.remove_repeats(none), near_duplicates.near_duplicate_groups(none), near_duplicates.drop_near_duplicates(none),
        decontamination.find_contamination(none, benchmark), sharding.assign_shards(none, 100), bpe.encode_texts(none, tokenizer),
        toxicity.score_toxicity(none, toxicity.train_toxicity(none, labels)), vectors.nearest_vectors(no_vectors, no_vectors),
        language.identify_languages(none, language.train_languages(none, labels)),
    ):
        assert result.count() == 0


def test_length_alone_makes_no_text_toxic():
    """The insults are made-up words."""
    rnd = random.Random(2)
    texts = [". ".join(prose(i * 50 + k, 8) for k in range(rnd.randrange(2, 12))) for i in range(400)]
    labels = np.array([i % 5 == 0 for i in range(400)], int)
    texts = [f"{t}. you {rnd.choice(['zorgblat', 'fnarkel'])} {prose(i, 3)}" if toxic else t for i, (t, toxic) in enumerate(zip(texts, labels))]
    model = toxicity.fit([t.encode() for t in texts], labels, np.ones(400))
    numbers = "\n".join(f"{i} {7 * i}" for i in range(10_000))
    long = ". ".join(prose(9000 + i, 8) for i in range(3000))
    bags = toxicity.Sentences.of([t.encode() for t in (numbers, long, f"{long}. you zorgblat", "you fnarkel", "")])
    scores = toxicity.noisy_or(model.sentence_scores(bags), bags.per_text)
    assert (scores >= toxicity.THRESHOLD).tolist() == [False, False, True, True, False]


def test_pipeline_stages_keep_columns_of_any_name(spark, benchmark):
    enable_checkpoints(spark)
    rows = [(i, prose(8, 60) + " " + prose(20 + i, 60), "kept", "too") for i in range(3)]
    given = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string, cuts string")
    harmless = toxicity.ToxicityModel(np.zeros(toxicity.BUCKETS), -40.0)
    for out in (
        passages.remove_repeats(given), near_duplicates.drop_near_duplicates(given),
        toxicity.drop_toxic(given, harmless), decontamination.remove_contamination(given, benchmark),
    ):
        assert [(r["a.b"], r["cuts"]) for r in out.collect()] == [("kept", "too")] * 3


def test_one_near_copy_stays_where_ids_repeat_or_lack(spark):
    enable_checkpoints(spark)
    base = prose(5, 100)
    rows = [(1, base), (1, base + " more"), (None, base + " extra"), (None, prose(6, 100)), (2, base), (3, None), (4, None)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0) for r in kept) == [0, 1, 3, 4]


def test_samples_draw_usable_texts_and_count_an_id_once(spark):
    rows = [(i, "long " * 50 if i % 2 else f"text {i}") for i in range(200)] + [(0, "text 0")] * 50 + [(None, "x"), (500, None)]
    labels = [(i, int(i < 20)) for i in range(200)] * 3 + [(500, 1), (None, 1), (7, None)]
    given = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, label int")
    sample = labelled_texts(*given, per_label=12, max_bytes=100)
    assert sample["doc_id"].is_unique and set(sample["doc_id"] % 2) == {0}
    assert sample["label"].value_counts().to_dict() == {0: 12, 1: 10}
    assert sample.groupby("label")["importance"].sum().round(6).to_dict() == {0: 90, 1: 10}
