"""Operators of the corpus pipeline against plain versions, on small made-up rows."""

import gzip
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from trackwash.llm import (
    archives,
    languages,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeated_strings,
    sampled_pieces,
    token_files,
)
from trackwash.llm.lattice import Lattice, load_pieces, load_tree, pieces_path
from trackwash.llm.tokens import load_tokenizer, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, key string, node long, part int, length int, ranges string"


def _prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("the of ans wer bla tion ere from with gre at ing été über niño".split()) + rng.choice(["", "", "er", "ed."]) for _ in range(n))


def _rows():
    base = _prose(1, 300)
    near = base.split()
    near[40] = near[200] = "changed"
    texts = [base, base, " ".join(near), _prose(2, 90) + " " + " ".join(base.split()[100:180]), None, "", " \n ", "word",
             "word", "a  b\t\n\n ▁x 日本 \u0000 é", _prose(3, 20_000), "x" * 5_000, "THE!! " * 60]
    rows = [(i, t, "en" if i % 2 else None, "k", 1, 2, 3, "r") for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, _prose(4, 60), "en", "k", 1, 2, 3, "r")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(rows):
    return {r.doc_id: r for r in rows}


def test_repeated_strings_match_a_plain_search(documents):
    _compare_with_plain_search(documents)


def test_a_common_notice_is_not_sorted_in_one_piece(spark, monkeypatch):
    limit, plain = 4000, repeated_strings.repeated_starts

    def bounded(texts, length):
        assert sum(map(len, texts)) < 3 * limit
        return plain(texts, length)

    monkeypatch.setattr(repeated_strings, "BLOCK_BYTES", limit)
    monkeypatch.setattr(repeated_strings, "repeated_starts", bounded)
    # Made-up texts around one notice; every fifth has the same words before it.
    notice, before = " ".join(_words_of(1, 25)), " ".join(_words_of(2, 20))
    texts = [" ".join([*_words_of(10 + i, 40), before if i % 5 == 0 else "", notice, *_words_of(1000 + i, 40)]) for i in range(150)]
    _compare_with_plain_search(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def _compare_with_plain_search(documents):
    texts = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    times = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_strings.remove_repeats(documents).collect())
    expected = Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if times[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        spans = int((gone[1:] < gone[:-1]).sum())
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected[doc_id, len(text), len(text) - len(kept), spans, kept] += 1
    assert got == expected


def test_suffix_order_is_lexicographic():
    rng = np.random.default_rng(5)
    for symbols in (2, 3, 257):
        for _ in range(40):
            text = rng.integers(0, symbols, rng.integers(1, 70))
            assert repeated_strings.suffix_order(text, 77).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_near_duplicates_match_a_plain_comparison(documents):
    got = near_duplicates.duplicate_classes(documents).collect()
    classes = {r.doc_id: r.class_id for r in got}
    assert len(got) == documents.count()
    assert classes[0] == classes[1] == classes[2] == 0
    assert classes[7] == classes[8] == 7
    assert classes[4] == classes[5] == 4
    assert [classes[i] for i in (3, 6, 9, 10, 11, 12)] == [3, 6, 9, 10, 11, 12]
    kept = near_duplicates.keep_one_per_class(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == [-1, 0, 3, 4, 6, 7, 9, 10, 11, 12]


def test_signatures_estimate_the_weighted_similarity():
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[:300] * 2), " ".join(words[100:] + words[100:300])]
    owner, items, weights = near_duplicates.word_shingles(texts)
    a, b = (dict(zip(items[owner == i].tolist(), weights[owner == i].tolist())) for i in (0, 1))
    true = sum(min(a.get(x, 0), b.get(x, 0)) for x in a) / sum(max(a.get(x, 0), b.get(x, 0)) for x in {*a, *b})
    first, second = near_duplicates.bag_signatures(2, owner, items, weights)
    assert abs((first == second).mean() - true) < 0.16


def _words_of(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_word_by_word_encoding_equals_whole_texts(documents):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_file(tokenizer_path(name))
        plain.encode_special_tokens = True
        texts = [r.text for r in documents.collect() if r.text] + ["a b\x1c !\x1d  c's <|endoftext|>\n\n x", "\r\n a", "É.\nÀb, c"]
        for text in texts:
            ids = np.frombuffer(load_tokenizer(tokenizer_path(name)).encode(text), "<u4").tolist()
            assert ids == plain.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, documents, tmp_path):
    path, file = str(tmp_path / "tokens"), tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(documents, path, file, end_id=2)
    stored = token_files.read_token_files(spark, path)
    rows = sorted(stored.collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, *range(13)]
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) for r in rows)])[:-1].tolist()
    texts = {i: t for i, t, *_ in _rows()}
    for r in rows:
        assert r.ids == [*np.frombuffer(load_tokenizer(file).encode(texts[r.doc_id]), "<i4"), 2]
    sums = {r.start: r.ids_crc32 for r in token_files.checksums(stored).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows}


def test_packing_fills_sequences(documents):
    rows = packing.pack_documents(documents, tokenizer_path("byte_bpe_50k.json")).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= packing.CAPACITY
    assert len(sequences) <= -(-sum(r.length for r in rows) // packing.CAPACITY) + 1


def test_packing_plan_places_every_rank_once():
    rng = random.Random(3)
    for _ in range(50):
        counts = Counter(rng.randint(1, 60) for _ in range(rng.randint(0, 400)))
        room, seen = Counter(), Counter()
        runs = sorted(packing.plan_packing(counts, 60))
        for run, after in zip(runs, [*runs[1:], None]):
            end = after.first if after and after.length == run.length else counts[run.length]
            for rank in range(run.first, end):
                room[run.sequence + (rank - run.first) // run.per_sequence] += run.length
                seen[run.length] += 1
        assert seen == counts and max(room.values(), default=0) <= 60


def test_sampled_pieces_are_lossless_and_reproducible(documents):
    first, again = (sampled_pieces.sample_pieces(d, pieces_path()).collect() for d in (documents, documents.repartition(5)))
    assert all(r.restored for r in first)
    assert {r.doc_id: r.pieces for r in first} == {r.doc_id: r.pieces for r in again}
    assert len({tuple(r.pieces) for r in first if r.doc_id in (0, 1)}) == 2


def test_every_piece_of_text_is_in_the_lattice():
    special = {"<unk>", "<s>", "</s>", *(f"<0x{b:02X}>" for b in range(256))}
    pieces = {p: i for i, p in enumerate(load_pieces(pieces_path())) if p not in special}
    lattice = Lattice(load_tree(pieces_path()), list(pieces))
    assert lattice.edges[lattice.starts, lattice.sizes - 1].tolist() == list(pieces.values())
    assert "▁information" in pieces and "</" in pieces


def test_languages_of_held_out_documents(spark, sf001):
    rows = languages.document_languages_job(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    held = rows.where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held) > 0


def test_texts_without_letters_have_no_language(documents):
    found = _by_id(languages.identify_languages(documents, languages.train_on(documents)).collect())
    assert [found[i].lang_pred for i in (4, 5, 6)] == ["und"] * 3 and found[0].lang_pred == "en"


def test_numerals_are_no_letters(spark, documents):
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(["½ ² ① Ⅷ", "12", "é"])], "doc_id long, text string")
    found = _by_id(languages.identify_languages(texts, languages.train_on(documents)).collect())
    assert [found[i].lang_pred for i in range(3)] == ["und", "und", "en"]


def test_a_field_of_an_archive_stays_on_its_line():
    assert archives.one_line("http://x/a\nb: c\r") == "http://x/a%0Ab: c%0D"


def test_quality_measures():
    rules = quality.QualityRules(np.zeros((0, quality.BINS), "i8"))
    found = rules.measure("a b c d e f\na b c d e\n\na b c d e # g h")
    assert (found["n_words"], found["n_repeat_words"], found["n_dup_lines"], found["n_symbols"]) == (19, 15, 0, 1)
    assert found["base_failed"] and not found["kept"]
    assert rules.measure(None)["n_words"] == 0 and rules.measure("x y\n x\nx y")["n_dup_lines"] == 1


def test_neighbours_reach_nine_tenths_of_exact_search(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)).astype("f4")
    vectors[5:40] = vectors[4]
    odd = [(3000, None), (3001, []), (3002, [0.0] * 16), (3003, [float("nan")] * 16), (3004, [None] * 16)]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0 or vec_id = 7")).collect()
    units = vectors.astype("f8") / np.linalg.norm(vectors.astype("f8"), axis=1, keepdims=True)
    found, hits = {}, 0
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    for query, ids in found.items():
        near = np.round(units @ units[query], 9)
        near[query] = -2
        hits += len(set(ids) & set(np.lexsort((np.arange(3000), -near))[:5].tolist()))
    assert len(found) == 61 and hits >= 0.9 * 5 * 61
    assert found[7] == [4, 5, 6, 8, 9]


def test_arc_versions_become_warc(spark, tmp_path):
    def arc(version, fields, middle, bodies):
        about = f"{version} 0 Example\n{fields}\n".encode()
        out = f"filedesc://a 0.0.0.0 20260101000000 text/plain{middle} {len(about)}\n".encode() + about
        for i, body in enumerate(bodies):
            block = b"HTTP/1.1 200 OK\r\n\r\n" + body
            out += f"\nhttp://x/{version} {i} 192.0.2.1 2026010203 text/html{middle} {len(block)}\n".encode() + block
        return out

    bodies = [b"same", b"\xff\r\n\r\nWARC/1.1\r\n", b"", b"same"]
    files = [("a", bytearray(arc(1, "URL IP-address Archive-date Content-type Archive-length", "", bodies))),
             ("b", bytearray(gzip.compress(arc(2, "URL and more", " 200 - - 0 -", bodies[:1]))))]
    records = archives.arc_records(spark.createDataFrame(files, "path string, content binary"))
    archives.write_warc(records, str(tmp_path / "warc"), "url")
    rows = {r.url: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert bytes(rows["http://x/1 1"].payload) == bodies[1] and rows["http://x/1 0"].date == "2026-01-02T03:00:00Z"
    assert [rows[u].record_type for u in ("http://x/1 0", "http://x/1 3", "http://x/2 0")] == ["response", "revisit", "revisit"]
    assert rows["http://x/2 0"].refers_to == rows["http://x/1 0"].record_id and rows["http://x/2 0"].payload_bytes == 4
    with pytest.raises(ValueError):
        list(archives.parse_arc(bytes(files[0][1])[:-2]))
