"""Merkle proofs and fill-in-the-middle texts against direct computations, on rows made for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F

from aerolake.llm import infill, merkle, queries

TEXTS = ["", None, " ", "a", "one TWO  three\n", " \t lead", "é日本 😀 x", "has <S> inside", "  no blank", "A" * 5000 + " b" * 300]


def _write(spark, rows, columns="doc_id long, text string, lang string, source string, n_chars long"):
    folder = tempfile.mkdtemp(prefix="documents-test-")
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    return folder


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    doc_id, text, lang, source, n_chars = row
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return _hash(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def _tree(nodes):
    """The top of a list of digests, and each one's siblings on the left and right of its path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i // 8 * 8
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 8])))
        nodes = [_hash(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], paths


def _manifest(rows):
    """doc_id to (leaf, subroot, root, digest of the siblings, folded root, verified)."""
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {lang: _tree([_leaf(r) for r in groups[lang]]) for lang in langs}
    root, crown = _tree([trees[lang][0] for lang in langs])
    out = {}
    for lang, above in zip(langs, crown):
        subroot, paths = trees[lang]
        for row, path in zip(groups[lang], paths):
            path = path + above
            text = row[1]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            fold = _leaf((row[0], text, *row[2:]))
            for left, right in path:
                fold = _hash(left, fold, right)
            out[row[0]] = (_leaf(row), subroot, root, _hash(*(a + b for a, b in path)), fold, fold == root)
    return out


@pytest.mark.parametrize("levels, count", [(4, 700), (1, 700), (4, 1), (2, 65)])
def test_proofs_match_trees_built_directly(spark, monkeypatch, levels, count):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 8**levels)
    rng = random.Random(3)
    langs = [None, "", "de", "en", "en", "en", "é", *(f"l{i}" for i in range(9))]
    rows = [(i * 7, rng.choice(TEXTS), rng.choice(langs), rng.choice(["s", None]), rng.choice([None, i])) for i in range(count)]
    got = queries.document_proofs(spark, _write(spark, rows)).collect()
    assert len(got) == count
    assert {r[0]: tuple(r)[1:] for r in got} == _manifest(rows)


def test_manifest_keeps_repeated_rows_and_any_column(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "b", "y"), (None, None, "z")]
    table = spark.createDataFrame(rows, "rank long, tree string, digest string")
    got = merkle.manifest(table, group="tree", order="rank", leaf="digest").collect()
    assert sorted(map(str, (tuple(r["row"]) for r in got))) == sorted(map(str, rows))
    assert len({r["root"] for r in got}) == 1
    assert merkle.manifest(table.limit(0), group="tree", order="rank", leaf="digest").count() == 0


TOKEN = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def _infilled(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    draw = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(draw[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        form, out, sizes = "plain", text, (None, None)
    elif h[3] % 100 < 80:
        form, out, sizes = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", (len(prefix), len(middle))
    else:
        form, out, sizes = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", (len(prefix), len(middle))
    return (doc_id, len(tokens), form, *sizes, _hash(out), _hash(text))


def test_infilled_texts_match_a_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(infill, "MATRIX_BYTES", 2000)
    rng = random.Random(4)
    rows = [(i, t) for i, t in enumerate(TEXTS * 4)]
    rows += [(100 + i, "".join(rng.choice("ab \n\té😀<P>") for _ in range(rng.randint(0, 200)))) for i in range(400)]
    table = [(i, t, None, None, None) for i, t in rows]
    got = queries.infilled_documents(spark, _write(spark, table)).collect()
    assert sorted(map(tuple, got)) == sorted(_infilled(i, t) for i, t in rows)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert queries.infilled_documents(spark, _write(spark, table[:0])).count() == 0


def test_restoring_gives_back_parts_that_look_like_half_a_mark(spark):
    text = "a <P b< S> <M"
    rows = [(f, i, j) for f in ("psm", "spm") for i in range(len(text) + 1) for j in range(len(text) + 1 - i)]
    table = spark.createDataFrame(rows, "form string, i long, j long")
    output = infill.rearranged(F.lit(text), F.col("form"), F.col("i"), F.col("j"))
    assert table.select(infill.restored(output, F.col("form")).alias("t")).distinct().collect() == [(text,)]
