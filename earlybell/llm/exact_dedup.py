"""Finding and removing exact copies, with built-in functions only.

One scan reduces every text to a 128-bit hash, and only these hashes are grouped. The texts of documents
that share a hash are then compared byte for byte, so a collision can never merge different texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
)

from earlybell.llm.columns import text_or_empty
from earlybell.llm.joins import (
    document_key,
    deduplicate_by_group,
    get_duplicate_group_members,
    with_join_hint,
)
from earlybell.operators.skew import salted_join
from earlybell.storage.workspace import materialize


@dataclass(frozen=True)
class ExactDedupPolicy:
    """Texts are copies if they are equal after ``normalise``; the one with the smallest or largest id stays.

    ``hash_bits`` leading bits of the SHA-256 form the groups. Fewer bits mean more comparisons, and the same result.
    """

    normalise: Callable[[Column], Column] | None = None
    keep: Literal["smallest", "largest"] = "smallest"
    hash_bits: int = 128

    def __post_init__(self) -> None:
        if self.keep not in ("smallest", "largest") or self.hash_bits not in range(
            8, 257, 8
        ):
            raise ValueError(
                "keep must be smallest or largest, and hash_bits a multiple of 8 up to 256"
            )

    def content(self) -> Column:
        """The bytes that are compared."""
        return (
            self.normalise(text_or_empty()) if self.normalise else text_or_empty()
        ).cast("binary")

    def precedence(self) -> Column:
        """Least for the copy that stays."""
        key = document_key()
        return (
            key
            if self.keep == "smallest"
            else key.withField("id", bitwise_not(key["id"]))
        )


def find_exact_copies(
    documents: DataFrame, policy: ExactDedupPolicy = ExactDedupPolicy()
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Null and empty texts are copies of each other. Exactly one row of a group is kept, even if rows or
    ids repeat; a row without an id is that one only if no copy has an id. Long texts are compared whole,
    other columns are ignored whatever their names, and an empty table gives no rows.
    """
    hashed = _hash_documents(documents, policy)
    members = with_join_hint(get_duplicate_group_members(hashed))
    alone = hashed.join(members, "key", "left_anti").selectExpr(
        "key.id AS doc_id",
        "key.id AS keep_id",
        "1L AS group_size",
        "true AS kept",
        "text_sha256",
    )
    suspects = materialize(
        documents.select("doc_id", "text", document_key().alias("key"))
        .join(members, "key")
        .select(
            col("key.id").alias("doc_id"),
            "group",
            policy.content().alias("content"),
            struct(
                policy.precedence().alias("order"),
                monotonically_increasing_id().alias("row"),
            ).alias("place"),
        )
    )
    same_bytes = ["group", "content"]
    groups = suspects.groupBy(*same_bytes).agg(
        min_by("doc_id", "place").alias("keep_id"),
        count("*").alias("group_size"),
        F.min("place").alias("first"),
    )
    compared = salted_join(
        suspects, materialize(groups), same_bytes, "inner", spread_by=["place"]
    )
    return alone.union(
        compared.selectExpr(
            "doc_id", "keep_id", "group_size", "place = first", "sha2(content, 256)"
        )
    )


def drop_exact_duplicates(
    documents: DataFrame, policy: ExactDedupPolicy = ExactDedupPolicy()
) -> DataFrame:
    """The rows that ``find_exact_copies`` keeps, with their columns unchanged."""
    members = get_duplicate_group_members(_hash_documents(documents, policy))
    return deduplicate_by_group(
        documents, members, policy.precedence(), split_by=[policy.content()]
    )


def _hash_documents(documents: DataFrame, policy: ExactDedupPolicy) -> DataFrame:
    digests = documents.select(
        document_key().alias("key"), sha2(policy.content(), 256).alias("text_sha256")
    )
    return materialize(digests).withColumn(
        "group", unhex(substring("text_sha256", 1, policy.hash_bits // 4))
    )
