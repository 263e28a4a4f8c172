"""Operators on token ids and pieces of text against plain Python versions.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import zlib
from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cinestat.llm import align_tokens, fill_middle, queries, token_files, tokens, winnow
from tests.llm.test_text_operators import words

ODD = ["", " ", "a", "  two  spaces ", "line\n next\r\n\n end ", "tab\t x", "don't  stop", "<|endoftext|> here <|endoftext|>", "<P> marked", "naïve café 東京 😀 x", "▁ low line", "\x00 nul \x1c x", "  nbsp 　 wide", "a" * 700, "x y " * 2000]


@pytest.fixture(scope="module")
def vocabularies():
    return [tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, NULL texts, repeated rows, a missing id and an id with many texts; a column with a clashing name."""
    texts = [*ODD, *(" ".join(words(30 + 9 * k, k, 60)) for k in range(40))]
    rows = [(k, t) for k, t in enumerate(texts)] + [(None, "no id"), (None, None), (500, None), (501, "twice"), (501, "twice")]
    rows += [(7777, f"text {k} of one id") for k in range(60)]
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, place string").repartition(5)


def test_words_give_the_tokens_of_whole_texts(vocabularies):
    draw = random.Random(3)
    mixed = ["".join(draw.choices(["a", "Is", "'s", " ", "  ", "\n", "\t", "9", "é", "!", " ", "\x1d", "<|endoftext|>", ".", "?!", "\u3000", "\u2029", "\x85", "ll"], k=40)) for _ in range(4000)]
    for plain in (False, True):
        whole = Tokenizer.from_buffer(vocabularies[0])
        whole.encode_special_tokens = plain
        encoder = tokens.TokenEncoder(vocabularies[0], plain, most_words=50)
        for texts in (ODD, mixed, mixed[:50]):
            ids, at = encoder.encode(pa.array(texts))
            assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


    encoder = tokens.PieceEncoder(vocabularies[1], most_words=50)
    assert encoder.by_word
    for texts in (ODD, mixed):
        ids, at = encoder.encode(pa.array([f" {t}" for t in texts]))
        assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == encoder.pieces.encode(texts)


def test_new_words_are_encoded_in_small_runs(vocabularies, monkeypatch):
    encoder, runs = tokens.TokenEncoder(vocabularies[0]), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (runs.append(len(words)), learn(words)))
    text = " ".join(f"w{i}" for i in range(50_000))
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(runs) >= 50_000 and max(runs) <= 1 << 14


@pytest.mark.parametrize("n", [1, 511, 512, 513, 1024, 5000])
def test_every_token_is_read_directly(n):
    draw = np.random.default_rng(n)
    ids = draw.integers(0, 1 << draw.choice([1, 8, 9, 16, 17, 32], n), dtype=np.int64).astype(np.uint32)
    file = token_files.TokenFile(token_files._file(0, 0, [None, 5], [np.array([n - 1, 1])], [ids]) + b"\n")
    assert [file.token(i) for i in range(n)] == ids.tolist()
    for _ in range(50):
        a, b = sorted(draw.integers(0, n + 1, 2))
        assert file.tokens(a, b).tolist() == ids[a:b].tolist()
    assert file.text_ids == [None, 5] and file.offsets.tolist() == [0, n - 1, n]
    with pytest.raises(IndexError):
        file.token(n)


@pytest.mark.parametrize("file_tokens", [1, 1 << 24])
def test_token_files_give_back_every_text(spark, docs, vocabularies, tmp_path, file_tokens):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, vocabularies[0], file_tokens=file_tokens)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    whole = Tokenizer.from_buffer(vocabularies[0])
    expected, start = Counter(), 0
    for doc_id, text in docs.select("doc_id", F.coalesce("text", F.lit(""))).collect():
        ids = np.array([*whole.encode(text, add_special_tokens=False).ids, 0], "<u4")
        expected[doc_id, len(ids), zlib.crc32(ids.tobytes())] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == expected
    for r in got:
        assert r.start == start
        start += r.n_tokens
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: (i is not None, i))


def test_token_files_of_an_empty_table(spark, docs, vocabularies, tmp_path):
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), vocabularies[0])
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def middle_filled(doc_id, text):
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return "plain", None, None, text
    a, b = min(h1 % (len(text) + 1), h2 % (len(text) + 1)), max(h1 % (len(text) + 1), h2 % (len(text) + 1))
    if h4 % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("unit", [7, 4096])
def test_middle_is_filled_and_texts_are_restored(docs, unit):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected, outputs = Counter(), Counter()
    for doc_id, text in docs.select("doc_id", F.coalesce("text", F.lit(""))).collect():
        form, prefix, middle, output = middle_filled(doc_id, text)
        expected[doc_id, len(text), form, prefix, middle, digest(output), digest(text)] += 1
        outputs[doc_id, form, output] += 1
    assert {key[2] for key in expected} == {"plain", "psm", "spm"}
    pieces = fill_middle.fill_in_middle(docs, unit=unit)
    assert Counter(map(tuple, fill_middle.digests(pieces).collect())) == expected
    assert Counter(map(tuple, fill_middle.whole_texts(pieces).collect())) == outputs
    assert fill_middle.digests(fill_middle.fill_in_middle(docs.limit(0))).count() == 0


def aligned_plainly(texts, vocabularies):
    """Groups and links of every text from the byte ranges of all tokens."""
    first, second = Tokenizer.from_buffer(vocabularies[0]), SentencePieceProcessor(model_proto=vocabularies[1])
    first.encode_special_tokens = True
    a_bytes, b_bytes = tokens.byte_level_tokens(vocabularies[0]), align_tokens.piece_tokens(second)
    for text in texts:
        a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
        if not text or any(b"".join(table[i] for i in ids) != f" {text}".encode() for ids, table in ((a, a_bytes), (b, b_bytes))):
            yield [], [], [], []
            continue
        ends = [np.cumsum([len(table[i]) for i in ids]).tolist() for ids, table in ((a, a_bytes), (b, b_bytes))]
        groups, links = [], []
        shared = sorted(set(ends[0]) & set(ends[1]))
        for low, high in zip([0, *shared], shared, strict=False):
            inside = [ids[bisect_right(own, low) : bisect_right(own, high)] for ids, own in ((a, ends[0]), (b, ends[1]))]
            groups.append("|".join(",".join(map(str, ids)) for ids in inside))
        j = 0
        for i, end in enumerate(ends[0]):
            start = ends[0][i - 1] if i else 0
            while ends[1][j] <= start:
                j += 1
            k = j
            while k < len(b) and (ends[1][k - 1] if k else 0) < end:
                links.append((a[i], b[k]))
                k += 1
        yield a, b, groups, links


@pytest.mark.parametrize("frequent", [0, 40, 1 << 20])
def test_alignment_equals_byte_ranges(docs, vocabularies, frequent):
    rows = docs.select("doc_id", F.coalesce("text", F.lit(""))).collect()
    found = list(aligned_plainly([text for _, text in rows], vocabularies))
    count = Counter(pair for *_, links in found for pair in set(links))
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    expected = Counter()
    for (doc_id, _), (a, b, groups, links) in zip(rows, found, strict=True):
        best = sum(count[pair] == most[pair[0]] for pair in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        expected[doc_id, len(a), len(b), len(groups), len(links), best, sum(count[p] for p in links), digest] += 1
    aligned = align_tokens.align_documents(docs, *vocabularies)
    n_b = SentencePieceProcessor(model_proto=vocabularies[1]).get_piece_size()
    assert Counter(map(tuple, align_tokens.count_links(aligned, n_b, frequent).collect())) == expected


def test_alignment_of_an_empty_table(docs, vocabularies):
    assert align_tokens.compare_tokenizers(docs.limit(0), *vocabularies).count() == 0


def test_an_id_with_many_texts_keeps_one_chain(docs):
    keyed = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("k"), F.coalesce("text", F.lit("")).alias("t"))
    texts = [r.t for r in keyed.withColumn("h", F.xxhash64("t")).orderBy(F.desc("k"), F.desc("h")).collect()]
    expected = [hashlib.sha256((t[: len(t) - len(t) // 2] + n[: len(t) // 2]).encode()).hexdigest() for t, n in zip(texts, texts[1:] + texts[:1], strict=True)]
    assert sorted(r.edited_sha256 for r in winnow.compare_with_edit(docs).collect()) == sorted(expected)


def test_queries_take_whole_tables(spark, sf_small):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    n = documents.count()
    files = queries.document_token_files(spark, sf_small)
    assert files.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and files.count() == n
    filled = queries.fill_in_middle_documents(spark, sf_small)
    digests = documents.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("restored_sha256"))
    assert filled.join(digests, ["doc_id", "restored_sha256"]).count() == n
    aligned = queries.tokenizer_alignment(spark, sf_small)
    assert aligned.count() == n and aligned.where("n_links >= n_a and n_links >= n_b and n_best <= n_links").count() == n
