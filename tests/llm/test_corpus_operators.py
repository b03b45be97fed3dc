"""Corpus operators on small tables made up for these tests, against plain versions."""

import itertools
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadgauge.llm import (
    decontamination, language, mixing, queries, shingle_join, surrogates, token_files, url_rules,
    vector_groups, warc,
)
from loadgauge.llm.storage import new_folder, stored, write_file
from tests.llm import plain

WORDS = "one two three four five six seven eight nine ten eleven twelve red green blue tree house river stone cloud".split()


def text(seed, length):
    return " ".join(np.random.default_rng(seed).choice(WORDS, length))


BASE = text(1, 80)
# Exact and near copies, a null, an empty and a blank text, one without ASCII, and a very long one.
TEXTS = [BASE, BASE, BASE + " extra", "new " + BASE, text(2, 80), None, "", " \t\n", "日本語 текст ñandú", text(3, 9000), "Tree", "tree"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["b", None, "a"][i % 3], "en", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, score string")


def rows(df, *names):
    return Counter(tuple(r[n] for n in names) for r in df.collect())


def test_url_rules(spark):
    urls = ["http://www.example.com/en/x?q", "https://a.EXAMPLE.com/en/", "ftp://example.com/fr/", "http://x.net/es/1#t", "http://net/es/",
            "http://com", "http://notexample.com/en/", None, "", "no scheme", "http://x.org/en/", "http://x.net/es/1#t"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("verdict", F.lit("old"))
    found = url_rules.judge_urls(pages, queries.rule_table(spark))
    assert rows(found, "page_id", "host", "path", "rule", "verdict") == Counter(
        (i, *plain.judge(u, queries.PAGE_RULES)) for i, u in enumerate(urls))
    assert url_rules.judge_urls(pages.limit(0), queries.rule_table(spark)).count() == 0


def test_nested_url_rules(spark):
    # Rules made up for the test; many hosts and paths lie within others.
    rng = np.random.default_rng(6)
    hosts, paths = ["com", "a.com", "b.a.com", "b.com", "net", "acom"], ["/", "/en/", "/en/us/", "/en/us", "/fr/", "/e"]
    for _ in range(3):
        rules = {(str(rng.choice(hosts)), str(rng.choice(paths))): str(rng.choice(["allow", "block"])) for _ in range(14)}
        rules = [(*rule, verdict) for rule, verdict in rules.items()]
        urls = [f"http://{rng.choice(['', 'x.', 'b.'])}{rng.choice(hosts)}{rng.choice(['', *paths])}{rng.choice(['', 'z', 'us/'])}" for _ in range(300)]
        pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
        found = url_rules.judge_urls(pages, queries.rule_table(spark, rules), slices=2)
        assert rows(found, "page_id", "host", "path", "rule", "verdict") == Counter((i, *plain.judge(u, rules)) for i, u in enumerate(urls))


def test_mixing_meets_targets(docs):
    mixed = mixing.mix_sources(docs).collect()
    sizes = Counter()
    for r in mixed:
        sizes[r.source] += len(plain.SPACED_WORD.findall(r.text or ""))
    targets = plain.targets(sizes)
    for source, target in targets.items():
        own = [r for r in mixed if r.source == source]
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= max(r["size"] for r in own)
    assert all(r.taken == r["size"] * len(r.positions) <= 3 * r["size"] for r in mixed)
    order = [r.position for r in mixing.training_order(mixing.mix_sources(docs)).collect()]
    assert order == sorted(order) and 0 <= order[0] and order[-1] <= 1


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer
    found = token_files.tokenize_corpus(spark, docs, queries.tokenizer_path(), queries.END_ID, queries.VOCABULARY)
    whole, at, expected = Tokenizer.from_file(queries.tokenizer_path()), 0, Counter()
    for i, t in enumerate(TEXTS):
        ids = [*whole.encode(t or "", add_special_tokens=False).ids, queries.END_ID]
        expected[i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
        at += len(ids)
    assert rows(found, "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_token_files_open_without_spark(spark):
    # The end-of-text mark stands inside a text made up for this test.
    import pyarrow.parquet as pq
    from tokenizers import Tokenizer
    texts = ["a <|endoftext|> b", "c  <|endoftext|>", "plain", "<|endoftext"]
    table, folder = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), new_folder(spark, "test")
    token_files.write_token_files(table.repartition(3), folder, queries.tokenizer_path(), queries.END_ID, queries.VOCABULARY)
    local = folder.removeprefix("file:")
    found, whole = {}, Tokenizer.from_file(queries.tokenizer_path())
    for part in pq.read_table(f"{local}/index").to_pylist():
        tokens = np.memmap(f"{local}/tokens-{part['name']}", dtype=part["width"], mode="r")
        offsets, ids = np.fromfile(f"{local}/offsets-{part['name']}", "<u8"), np.fromfile(f"{local}/ids-{part['name']}", "<i8")
        found |= {int(i): (part["base"] + int(a), tokens[int(a):int(b)].tolist()) for i, a, b in zip(ids, offsets, offsets[1:])}
    at = 0
    for i, t in enumerate(texts):
        expected = [*whole.encode(t, add_special_tokens=False).ids, queries.END_ID]
        assert found[i] == (at, expected)
        at += len(expected)
    assert 50256 in found[0][1] and 50256 not in found[3][1]


def test_token_files_follow_the_training_order(spark, docs):
    # A document without an id stands in the middle of the order.
    corpus = docs.withColumn("doc_id", F.when(F.col("doc_id") != 4, F.col("doc_id"))).repartition(3)
    mixed = stored(corpus_pipeline.mix_to_target_weights(spark, corpus, ""), new_folder(spark, "test"), "mixed")
    order = [r.doc_id for r in mixing.training_order(mixing.mix_sources(corpus)).collect()]
    found = corpus_pipeline.write_training_tokens(spark, mixed, "").orderBy("start").collect()
    assert [r.doc_id for r in found] == order
    assert None in order[1:] and len(set(order)) < len(order)


def test_archives_reject_records_inside_payloads(spark):
    # A payload that itself holds a complete record, made up to mislead the reader.
    fake = "x" * 150 + "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" + "y" * 300
    pages = [(3, "http://a/b c", fake), (1, "http://a", fake), (2, None, None), (4, "u", "short"), (5, "u", "short"), (6, "é", "é" * 200)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = new_folder(spark, "test")
    found = warc.read_archives(spark, warc.write_archives(table.coalesce(1), folder), folder, block_bytes=256)
    expected = Counter()
    for i, _, html in pages:
        data = (html or "").encode()
        expected[i, len(data), plain.sha256(data), *(("revisit", 1) if i == 3 else ("response", None))] += 1
    assert rows(found, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected


def test_archives_of_other_programs(spark):
    # Records made up for the test: other types, spellings and a header longer than one read.
    def record(version, fields, block):
        return f"WARC/{version}\r\n{fields}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    http = b"HTTP/1.1 200 OK\r\n\r\nhello"
    data = [record("1.0", "WARC-Type: warcinfo", b"software: x"),
            record("1.1", "warc-type:response\r\nX-Long: " + "x" * 5000 + "\r\nWARC-Target-URI: http://a\r\nContent-Type: application/http", http),
            record("1.0", "WARC-Type: request", b"GET / HTTP/1.1"),
            record("1.0", "WARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:1>", b""),
            record("1.0", "WARC-Type: response\r\nContent-Type: text/dns", b"a\r\n\r\nb")]
    folder = new_folder(spark, "test")
    size = write_file(f"{folder}/other.warc", data)
    files = spark.createDataFrame([(f"{folder}/other.warc", size)], "file string, bytes long")
    found = warc.read_archives(spark, files, folder, block_bytes=64)
    assert rows(found, "page_id", "url", "payload_bytes", "payload_digest", "record_type") == Counter([
        (None, "http://a", 5, plain.sha256(b"hello"), "response"), (None, None, None, None, "revisit"),
        (None, None, 6, plain.sha256(b"a\r\n\r\nb"), "response")])


def test_benchmark_passages(spark, docs):
    items = [(1, text(2, 80)[40:200]), (2, "TREE!"), (3, None), (4, "..."), (5, "nothing of this kind")]
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), max_windows=7)
    expected = plain.passages(list(enumerate(TEXTS)), items)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == expected
    for r in found.where("n_hit > 0").collect():
        assert sum(len(decontamination.words(r.text[p.start:p.end])) for p in r.passages) == r.n_hit


@pytest.mark.parametrize("exact", [False, True])
def test_near_copies(spark, docs, exact):
    found = shingle_join.near_copies(spark, docs, exact=exact)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == plain.near_groups(list(enumerate(TEXTS)))


@pytest.mark.parametrize("percent, n, exact", [(90, 3, False), (80, 5, False), (80, 5, True)])
def test_near_copies_that_share_a_passage(spark, percent, n, exact):
    rng = np.random.default_rng(5)
    draw = lambda size: [f"w{i}" for i in rng.integers(0, 3000, size)]
    passage, texts = draw(60), []
    for _ in range(6):
        base = draw(rng.integers(30, 400)) + passage
        for _ in range(30):
            copy = np.array(base, dtype=object)
            copy[rng.integers(0, len(base), rng.integers(0, max(2, len(base) // 40)))] = "changed"
            texts.append(list(copy))
    sets = [set(zip(*[t[i:] for i in range(n)])) for t in texts]
    links = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j and 100 * len(a & b) >= percent * len(a | b)}
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.near_copies(spark, table, percent, n, exact).collect()}
    assert found == plain.smallest_reachable(list(range(len(texts))), links)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_block(percent):
    rng = np.random.default_rng(percent)
    for size in [4, 5, 9, 10, 11, 40, 100, 333, 1000]:
        for _ in range(30):
            whole = np.sort(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
            part = np.delete(whole, rng.choice(size, size * (100 - percent) // 100, replace=False))
            assert np.isin(shingle_join.describe_set(whole, percent)[0], shingle_join.describe_set(part, percent)[0]).any()


def test_a_link_between_two_groups_of_equal_size_is_found():
    # Only the last two rows are alike; each belongs to another group.
    sketches = np.repeat(np.array([2 ** 64 - 1, 0xAAAAAAAAAAAAAAAA, 0, 0], np.uint64)[:, None], 64, axis=1)
    found = shingle_join._likely_links(np.arange(4), np.full(4, 100), sketches, np.array([0, 1, 0, 1]), 90)
    assert [set(pair) for pair in found] == [{2, 3}]


def test_vector_groups(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(40, 8))
    vectors = [(i, (base[i % 40] + rng.normal(size=8) * 0.12).tolist(), i % 2) for i in range(120)]
    vectors += [(200, vectors[0][1], 0), (201, None, 0), (202, [0.0] * 8, 0), (203, [float("nan")] * 8, 0), (204, vectors[0][1], None)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    usable = {i: (np.array(v) / np.linalg.norm(v), lab) for i, v, lab in vectors if i not in (201, 202, 203, 204)}
    links = {(a, b) for a in usable for b in usable if a != b and usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= 0.93}
    reach = plain.smallest_reachable([v[0] for v in vectors], links)
    count = Counter(a for a, _ in links)
    expected = {i: (count[i], reach[i], reach[i] == i) for i, *_ in vectors}
    for cell_rows in (1000, 20, 2):
        found = vector_groups.group_vectors(spark, table, cell_rows=cell_rows).collect()
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected


def test_vector_links_reach_over_many_cells(spark):
    # Evenly spread directions: cells are much smaller than the angle of a link.
    units = np.random.default_rng(4).normal(size=(300, 3))
    units /= np.linalg.norm(units, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(units)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in vector_groups.group_vectors(spark, table, cell_rows=3).collect()}
    assert found == dict(enumerate(((units @ units.T >= 0.93).sum(axis=1) - 1).tolist()))


def test_languages_of_mixed_texts():
    english, german = "the cat and the dog with this thing ".split(), "der hund und die katze mit einer sache ".split()
    draw = lambda words, seed: " ".join(np.random.default_rng(seed).choice(words, 30))
    model = language.train([draw(w, i) for i in range(60) for w in (english, german)], ["en", "de"] * 60)
    found = language.Labeller(model).label([draw(english, 99), draw(german, 98), None, "", "12 34!", draw(german, 97) + " the cat"])
    assert [f[0] for f in found] == ["en", "de", "und", "und", "und", "de"]
    assert all(0 <= f[1] <= 1 for f in found)


def test_forward_backward_equals_all_labellings():
    rng = np.random.default_rng(3)
    model, lengths = language.Model(["a", "b", "c"]), np.array([4, 2, 1])
    model.moves = rng.normal(size=(3, 3))
    local, starts = rng.random((7, 3)), np.cumsum(lengths) - lengths
    words, moves = np.zeros((7, 3)), np.zeros((3, 3))
    for start, length in zip(starts, lengths):
        paths = [np.array(p) for p in itertools.product(range(3), repeat=int(length))]
        weight = np.array([local[np.arange(start, start + length), p].prod() * np.exp(model.moves[p[:-1], p[1:]].sum()) for p in paths])
        for path, share in zip(paths, weight / weight.sum()):
            words[np.arange(start, start + length), path] += share
            np.add.at(moves, (path[:-1], path[1:]), share)
    ahead, behind = model.passes(local, starts, lengths)
    assert model.posteriors(local, starts, lengths) == pytest.approx(words)
    assert model.expected_moves(local, ahead, behind, np.array([1, 2, 3, 5])) == pytest.approx(moves)


def test_surrogates(spark):
    # Personal data made up for this test.
    texts = ["Mail jo.doe@shop.org or JO.DOE@shop.org, card 4111 1111 1111 1111.", "card 4111111111111111; ip 10.1.2.3.",
             "Frau Anna Muster met Mr. Bob Stone at +49 (30) 1234-5678", "nothing here", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(spark, table, "key").collect()}
    assert [found[i].n_replaced for i in range(6)] == [3, 2, 3, 0, 0, 0]
    assert [found[i].text for i in (3, 4, 5)] == texts[3:]
    for old in ("jo.doe", "JO.DOE", "4111 1111", "10.1.2.3", "Muster", "Stone", "1234-5678"):
        assert not any(old in (r.text or "") for r in found.values())
    mail = found[0].text.split()
    assert mail[1] == mail[3].rstrip(",")
    card = found[0].text.split("card ")[1].rstrip(".")
    assert card.replace(" ", "") == found[1].text.split()[1].rstrip(";") and [len(x) for x in card.split()] == [4] * 4
    digits = [int(c) for c in reversed(card.replace(" ", ""))]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert found[2].text.startswith("Frau ") and " met Mr. " in found[2].text


def test_surrogates_never_run_out(spark):
    # Numbers and names made up for this test, more than their forms have values.
    table = spark.createDataFrame([(i, f"call +1 55 {i:04d} or +{1000 + i % 1000}") for i in range(10_000)], "doc_id long, text string")
    found = [r.text for r in surrogates.replace_personal_data(spark, table.where("doc_id % 5 = 0"), "key").collect()]
    assert len({t.split(" or ")[0] for t in found}) == len(found) == 2000
    assert all(t.split(" or ")[1][:2] == "+1" and len(t.split(" or ")[1]) == 5 for t in found)
    given = surrogates.MALE_NAMES.split()[:30]
    people = spark.createDataFrame([(i, f"{name} Stone") for i, name in enumerate(given)], "doc_id long, text string")
    names = [r.text.split() for r in surrogates.replace_personal_data(spark, people, "key").collect()]
    assert len({n[0] for n in names}) == len(given) and len({n[1] for n in names}) == 1


def test_mentions_of_a_person_keep_one_family_name(spark):
    # Names made up for this test.
    texts = ["Mr. Bob Stone saw Mr Stone, Mrs. Stone and Anna Muster. Frau Muster left.", "Stone walls and Anna sings", "Мария Иванова и Г-н Иванова"]
    found = [r.text for r in surrogates.replace_personal_data(spark, spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    words = found[0].replace(",", "").replace(".", "").split()
    assert words[0] == "Mr" and words[2] == words[5] == words[7] and words[10] == words[12] != words[2]
    assert not {"Stone", "Muster", "Bob"} & set(words)
    assert found[1] == texts[1] and found[2].split()[1] == found[2].split()[-1] != "Иванова"
