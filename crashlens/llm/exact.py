"""Exact duplicates by deterministic block naming.

A text without its white space is cut into blocks of a fixed size.  Equal
blocks get the same integer name, then adjacent pairs of names are named the
same way, until one name is left for each document.  Names come from comparing
contents, never from a hash, so two documents share a name only if their texts
are equal.

Copies within a slice of a task's rows are matched there first, and only one of
them goes on to the shuffle.  Of a group of copies, one task therefore gets at most
one row for each slice of 8 MB of text.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import BLANKS, by_document, stored, unpacked

#: Bytes in a block; most documents have several.
BLOCK_BYTES = 1 << 11


def _compare_locally(texts: pa.Array) -> tuple:
    """Per text: the place in this slice of the first equal text, own place, code points, digest and bare text of first ones."""
    first: dict[bytes, int] = {}
    leader, digest, bare = [], [], []
    for place, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        text = text.translate(None, BLANKS)
        at = first.setdefault(text, place)
        leader.append(at)
        digest.append(hashlib.sha256(text).hexdigest() if at == place else digest[at])
        bare.append(text if at == place else None)
    return leader, range(len(leader)), pc.utf8_length(texts).cast(pa.int64()), digest, bare


def _named(blocks: DataFrame, *content: str) -> DataFrame:
    """Name each block by the smallest row that has the same content at the same place of an equally long document."""
    same = Window.partitionBy("n_blocks", "place", *content)
    return blocks.select("row", "n_blocks", "place", F.min("row").over(same).alias("name"))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find documents whose texts are equal once all white space is deleted.

    Returns every row of ``docs`` with ``keep_id`` (id of the group's row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` (of the text without
    white space).  The row with the most code points stays, then the one with
    the smallest id; a null id sorts first.  Null texts are empty, and all
    empty texts form one group.  Exactly one row of a group is kept, also when
    rows repeat with the same id.
    """
    rows = by_document(docs, text, _compare_locally, "leader bigint, own bigint, n_code_points bigint, text_sha256 string, bare binary")
    # Row numbers rise within a task's rows, so a row's number less its distance gives its leader's.
    number = F.monotonically_increasing_id()
    rows = stored(rows.withColumn("row", number).withColumn("leader", F.col("row") - F.col("own") + F.col("leader")).drop("own"), "exact-rows")

    n_blocks = F.greatest(F.lit(1), F.ceil(F.length("bare") / block_bytes)).cast("int")
    firsts = rows.where(F.col("bare").isNotNull()).select("row", n_blocks.alias("n_blocks"), "bare")
    places = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("place")
    blocks = firsts.select("row", "n_blocks", "bare", places).withColumn(
        "block", F.substring("bare", F.col("place") * block_bytes + 1, F.lit(block_bytes))
    )
    # The hash only orders the comparison: most blocks then differ in eight bytes.
    names = stored(_named(blocks.withColumn("hash", F.xxhash64("block")), "hash", "block"), "exact-names")

    longest = names.agg(F.max("n_blocks")).first()[0] or 1
    whole = names.where("n_blocks = 1")
    parts = names.where("n_blocks > 1")
    while longest > 1:
        left, right = (F.max(F.when(F.col("place") % 2 == side, F.col("name"))).alias(f"name_{side}") for side in (0, 1))
        pairs = parts.groupBy("row", "n_blocks", F.floor(F.col("place") / 2).alias("place")).agg(left, right)
        parts = stored(_named(pairs, "name_0", "name_1"), "exact-names")
        longest = (longest + 1) // 2
    identities = whole.unionByName(parts.where("n_blocks > 1")).select(F.col("row").alias("first_row"), "n_blocks", "name")

    best = F.struct((-F.col("n_code_points")).alias("shorter"), F.col("doc").getField(doc_id).alias("id"), "row")
    local = rows.groupBy("leader").agg(F.count("*").alias("n"), F.min(best).alias("best"))
    group = Window.partitionBy("n_blocks", "name")
    groups = local.join(identities, F.col("leader") == F.col("first_row")).select(
        "first_row", F.sum("n").over(group).alias("group_size"), F.min("best").over(group).alias("best")
    )
    found = rows.drop("bare").join(groups, F.col("leader") == F.col("first_row"))
    return unpacked(
        found, F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256"
    )
