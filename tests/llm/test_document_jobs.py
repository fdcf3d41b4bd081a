"""Document operators against plain Python that follows their definitions word by word."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closebook.llm import host_rules, leaks, length_histogram, line_dedup, token_files
from closebook.llm.encoders import WordEncoder

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def sample(spark, small_dir):
    """Real documents beside the odd ones."""
    return [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").where("doc_id < 250").collect()]


def measures(text):
    words = SPACED.findall(text or "")
    seen, dups = set(), 0
    for line in (text or "").split("\n"):
        if SPACED.search(line):
            dups += line in seen
            seen.add(line)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dups, len(repeated)


def test_measures(make_docs, odd_texts, sample):
    texts = odd_texts + sample
    rows = host_rules.base_rules(make_docs(texts)).collect()
    for row in rows:
        want = measures(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert len(rows) == len(texts)


def test_bad_host_takes_its_documents_along(make_docs):
    good, short = " ".join(f"w{i}" for i in range(80)), "too short"
    docs = make_docs([good] * 40 + [short], source="good").union(
        make_docs([short] * 200 + [good] * 2, source="bad")).union(make_docs([short], source="tiny")).union(
        make_docs([good], source=None))
    kept = Counter((r.host, r.base_failed, r.kept) for r in host_rules.judge_documents(docs).collect())
    assert kept == {("good", False, True): 40, ("good", True, False): 1, ("bad", True, False): 200,
                    ("bad", False, False): 2, ("tiny", True, False): 1, (None, False, True): 1}


def test_host_rules_on_empty_table(make_docs):
    assert host_rules.judge_documents(make_docs([])).collect() == []


def lines_kept(texts, least):
    keys = [[fold(line.strip(" \t\n\x0b\x0c\r")) for line in (t or "").split("\n")] for t in texts]
    df = Counter(key for own in keys for key in set(own) if key)
    return [[line for line, key in zip((t or "").split("\n"), own) if df[key] < least] for t, own in zip(texts, keys)]


def test_common_lines(make_docs, odd_texts, sample):
    texts = odd_texts + sample + [f"Menu\n text {i}\n  mENU \x0b\n{'É' if i % 2 else 'é'}" for i in range(8)]
    rows = line_dedup.drop_common_lines(make_docs(texts), min_documents=5).collect()
    want = lines_kept(texts, 5)
    assert len(rows) == len(texts)
    for row in rows:
        lines, total = want[row.doc_id], len((texts[row.doc_id] or "").split("\n"))
        assert (row.text or "", row.n_lines, row.n_dropped) == ("\n".join(lines), total, total - len(lines))
    assert set(rows[0].asDict()) == {"doc_id", "text", "source", "lines", "hits", "document", "n_lines", "n_dropped"}


def test_common_lines_with_repeated_ids(make_docs):
    cut = line_dedup.drop_common_lines(make_docs(["a\nb", "a\nc", "a\nc"], ids=[1, 1, None]), min_documents=3)
    assert sorted(r.text for r in cut.collect()) == ["b", "c", "c"]
    assert line_dedup.drop_common_lines(make_docs([])).count() == 0


def leaks_of(text, items, window=10):
    words, hit, found = ALNUM.findall(fold(text or "")), set(), set()
    for name, item in items:
        own = ALNUM.findall(fold(item or ""))
        size = min(window, len(own))
        runs = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1) if size else ():
            if tuple(words[i:i + size]) in runs:
                hit.update(range(i, i + size))
                found.add(str(name))
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("broadcast_windows", [leaks.BROADCAST_WINDOWS, 40])
def test_leaks(spark, make_docs, odd_texts, sample, small_dir, broadcast_windows):
    items = [tuple(r) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    items += [(100, None), (101, ""), (102, "漢字"), (103, "A, a; a"), (None, "one two three four"), (100, "five SIX")]
    texts = odd_texts + sample + [items[3][1].upper().replace(" ", " - "), f"before {items[5][1]} after"]
    table = leaks.benchmark_windows(spark.createDataFrame(items, "item_id long, text string"))
    items = [("" if name is None else name, text) for name, text in items]
    rows = leaks.mark_leaks(make_docs(texts), table, broadcast_windows=broadcast_windows).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_words, row.hits, row["items"]) == leaks_of(texts[row.doc_id], items)
    assert sum(bool(r.hits) for r in rows) > 5


def test_cut_leaks(spark, make_docs):
    passage = " ".join(f"w{i}" for i in range(12))
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = make_docs([f"Keep this. {passage}! And é this.", "clean", None, passage])
    cut = leaks.cut_leaks(leaks.find_leaks(docs, bench)).orderBy("doc_id").collect()
    assert [r.text for r in cut] == ["Keep this. ! And é this.", "clean", None, ""]
    none = leaks.find_leaks(docs, bench.limit(0))
    assert none.where(F.size("hits") > 0).count() == 0
    assert leaks.find_leaks(make_docs([]), bench).count() == 0


def test_leaks_with_other_columns_and_copies(spark):
    names = ["digest", "found", "spots", "size", "hash", "text", "items", "c0"]
    docs = spark.createDataFrame([(None, 1, 2, 3, 4, text, 5, 6) for text in ("x a b c", "x a b c", "a b", None)],
                                 ", ".join(f"{n} {'string' if n in ('digest', 'text') else 'long'}" for n in names))
    bench = spark.createDataFrame([(1, "A b, c"), (2, "a b c"), (3, "c a")], "item_id long, text string")
    rows = leaks.find_leaks(docs, bench).collect()
    assert sorted((r.text or "", r.hits, r["items"], r.size) for r in rows) == [
        ("", [], [], 3), ("a b", [], [], 3), ("x a b c", [1, 2, 3], ["1", "2"], 3), ("x a b c", [1, 2, 3], ["1", "2"], 3)]
    kept = leaks.drop_leaked(docs, bench)
    assert kept.columns == names and {tuple(r) for r in kept.collect()} == {(None, 1, 2, 3, 4, t, 5, 6) for t in ("a b", None)}


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files(spark, make_docs, odd_texts, sample, vocabulary, tmp_path):
    latin = "".join(map(chr, range(256))) + "'sdtmvel" * 20  # made up: every mix of letters, digits and signs
    texts = odd_texts + sample + ["it's a <|endoftext|> b\x1cc'd  ... ,x9y", "".join(random.Random(4).choices(latin, k=20_000))]
    ids = list(range(len(texts)))[::-1]
    path = str(tmp_path / "tokens")
    token_files.write_tokens(token_files.encode_documents(make_docs(texts, ids), WordEncoder(vocabulary)), path)
    read = token_files.read_tokens(spark, path)
    rows = {r.doc_id: r for r in read.collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_files.add_checksum(read).collect()}
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    for doc_id, text in sorted(zip(ids, texts)):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (rows[doc_id].start, rows[doc_id].n_tokens, rows[doc_id].tokens) == (start, len(want), want)
        assert sums[doc_id] == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)
    assert len(rows) == len(texts)


def test_token_files_of_odd_tables(spark, make_docs, vocabulary, tmp_path):
    encoder = WordEncoder(vocabulary)
    token_files.write_tokens(token_files.encode_documents(make_docs([]), encoder), str(tmp_path / "empty"))
    assert token_files.read_tokens(spark, str(tmp_path / "empty")).count() == 0
    repeated = make_docs(["a b", "a b", None], ids=[7, 7, None])
    token_files.write_tokens(token_files.encode_documents(repeated, encoder), str(tmp_path / "repeated"))
    rows = token_files.read_tokens(spark, str(tmp_path / "repeated")).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(None, 0, 1), (7, 1, 3), (7, 4, 3)]


def test_context_limits(spark, make_docs, odd_texts, sample, vocabulary):
    texts, tokenizer = odd_texts + sample, Tokenizer.from_file(vocabulary)
    lengths = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    limits = length_histogram.corpus_histogram(make_docs(texts), WordEncoder(vocabulary)).cache()
    rows = limits.collect()
    assert {r.n_tokens: r.documents for r in rows} == Counter(lengths)
    for r in rows:
        longer = [x for x in lengths if x > r.n_tokens]
        assert (r.longer_documents, r.longer_tokens) == (len(longer), sum(longer))
        assert r.kept_tokens == sum(min(x, r.n_tokens) for x in lengths)
    assert length_histogram.length_at(limits, 0.5).first().n_tokens == sorted(lengths)[(len(lengths) - 1) // 2]
    assert length_histogram.corpus_histogram(make_docs([]), WordEncoder(vocabulary)).count() == 0


def test_digest_of_kept_text_is_of_utf8(spark, make_docs):
    digest = make_docs(["é"]).select(F.sha2(F.col("text").cast("binary"), 256)).first()[0]
    assert digest == hashlib.sha256("é".encode()).hexdigest()
