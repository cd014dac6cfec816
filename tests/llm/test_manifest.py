"""Merkle proofs equal those of a plain tree built in memory."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from helpers import SCHEMA
from marquee.llm import jobs, manifest
from pyspark.sql import functions as F


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_proof(nodes, at):
    """The siblings of a leaf, lowest first, and the root."""
    siblings = []
    while len(nodes) > 1:
        siblings += [n for j, n in enumerate(nodes) if j // 2 == at // 2 and j != at]
        nodes, at = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], at // 2
    return siblings, nodes[0]


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")


# One group takes several stored levels, the others have one to three rows.
LANGS = ["en"] * 700 + ["de", None, None, "fr", "fr", "fr", "é"]


def test_proofs_of_documents(spark, tmp_path):
    rows = [(i * 3, None if i % 50 == 1 else f"text {i % 9}", lang, None if i % 4 else "web", None if i % 11 == 0 else i) for i, lang in enumerate(LANGS)]
    write(spark, tmp_path, rows)
    got = {r["doc_id"]: r for r in jobs.prove_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    groups = sorted(set(LANGS), key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: [row_digest((i, s, lang, n, t)) for i, t, lang, s, n in rows if lang == g] for g in groups}
    subroots = [plain_proof(leaves[g], 0)[1] for g in groups]
    seen = dict.fromkeys(groups, 0)
    for i, _, lang, _, n in rows:
        lower, subroot = plain_proof(leaves[lang], seen[lang])
        upper, root = plain_proof(subroots, groups.index(lang))
        row = got[i]
        assert (row["leaf"], row["subroot"], row["root"]) == (leaves[lang][seen[lang]], subroot, root)
        assert row["proof_sha256"] == digest(*lower, *upper)
        changed = n is not None and zlib.crc32(str(i).encode()) % 7 == 0
        assert row["verified"] == (not changed) and (row["folded_root"] == root) == (not changed)
        seen[lang] += 1


@pytest.mark.parametrize("n", [0, 1, 2])
def test_few_repeated_rows(spark, tmp_path, n):
    rows = spark.createDataFrame([(None, "x", 7)] * n, "id long, position string, leaf long")
    # Kept columns may have the names that the trees use.
    keep = {"position": F.col("position"), "size": F.col("leaf")}
    leaf = manifest.row_digest(F.col("id"), F.col("position"))
    proved = manifest.prove_rows(rows, leaf, F.lit(None).cast("string"), F.col("id"), f"{tmp_path}/m", keep).collect()
    one = row_digest((None, "x"))
    assert [(r["position"], r["size"], r["leaf"]) for r in proved] == [("x", 7, one)] * n
    assert all(r["root"] == (one if n == 1 else digest(one, one)) for r in proved)
