"""License notices against a plain search for their shingles."""

import random
import re

from closebook.llm.licenses import NOTICES, TEXTS, find_notices, notices


def shingles(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def test_planted_notices(spark, make_docs, odd_texts):
    rng = random.Random(4)

    def filler(n):
        return " ".join(f"w{rng.randrange(300)}" for _ in range(n))

    texts, want = list(odd_texts), set()
    for size in (0, 3, 50, 2000):
        for name, notice in NOTICES:
            want.add((len(texts), name))
            texts.append(f"{filler(size)}\n{notice.upper()} {filler(size)}")
    want |= {(len(texts), name) for name, _ in NOTICES}
    texts.append(" ".join(notice for _, notice in NOTICES))  # all of them close together
    texts.append("Licensed under the Apache")
    texts.append(" ".join(NOTICES[2][1].split()[:7]))  # half a notice
    rows = find_notices(make_docs(texts), notices(spark)).collect()
    assert {(r.doc_id, r.license) for r in rows} == want
    for r in rows:
        own, notice = shingles(texts[r.doc_id]), set(shingles(dict(NOTICES)[r.license]))
        assert r.contained == 1 and own[r.first_word] in {s for _, n in NOTICES for s in shingles(n)}
        assert notice <= set(own)


def test_every_place_of_every_text(spark, make_docs):
    texts, want = [], []
    for name, notice in NOTICES + TEXTS:
        n = len(re.findall(r"[^\W_]+", notice))
        for gap in (0, 1, 500):
            want += [(len(texts), name, 7 + i * (n + gap)) for i in range(3)]
            texts.append("w " * 7 + (notice + " " + "w " * gap) * 3)
    rows = find_notices(make_docs(texts), notices(spark)).collect()
    assert sorted((r.doc_id, r.license, r.first_word) for r in rows) == want


def test_bsd_licenses_are_told_apart(spark, make_docs):
    two, three = (dict(TEXTS)[f"BSD-{n}-Clause"] for n in (2, 3))
    disclaimer = " This software is provided by the copyright holders and contributors as is and any express warranties are disclaimed."
    texts = [two + disclaimer, three + disclaimer, three.replace("the copyright holder nor", "Example Company nor") + disclaimer,
             two.split(":")[0] + disclaimer]
    found = [(r.doc_id, r.license) for r in find_notices(make_docs(texts), notices(spark)).collect()]
    assert sorted(found) == [(0, "BSD-2-Clause"), (1, "BSD-3-Clause"), (2, "BSD-3-Clause"), (3, "BSD-2-Clause OR BSD-3-Clause")]


def test_real_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = {(r.doc_id, r.license) for r in find_notices(docs, notices(spark)).collect()}
    want = set()
    for r in docs.collect():
        own = set(shingles(r.text))
        want |= {(r.doc_id, name) for name, text in NOTICES if len(own & set(shingles(text))) >= 0.75 * len(set(shingles(text)))}
    assert found == want and want


def test_empty_tables(spark, make_docs):
    assert find_notices(make_docs([]), notices(spark)).count() == 0
    assert find_notices(make_docs(["a b c d e f"]), notices(spark).limit(0)).count() == 0
