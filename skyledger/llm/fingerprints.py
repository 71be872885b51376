"""Fingerprint texts as Merkle trees with three levels: paragraphs, sections and a root.

Paragraphs are delimited by line feeds. Sections use content-defined chunking: a section ends at an
empty paragraph or at one with a low hash (one in eight). Boundaries do not depend on position, so
an edit changes only its ancestor nodes and leaves later sections unchanged.

A tree is a struct of the `root` hash, `sections` (hash, first paragraph and size), paragraph hashes
(`paragraphs`) and paragraph lengths (`chars`). These hashes are hex-encoded SHA-256. Each paragraph
also has short hashes of its `phrases`, used to measure the overlap between differing paragraphs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import bind

LOW_HASH_THRESHOLD = "2"
# A phrase ends with its trailing punctuation, or after 48 characters without punctuation.
PHRASE_PATTERN = r"\P{P}{1,48}\p{P}{0,15}|\p{P}{1,15}"
# The low bits of a phrase hash store the phrase's length in characters.
PHRASE_CHARS_MASK = 63


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """Add each text's Merkle `tree`, and its root hash as `fingerprint`.

    Fingerprints are equal if and only if the texts are. Null text is treated as empty.
    """
    with_trees = docs.withColumn("tree", build_merkle_tree(F.col("text")))
    return with_trees.withColumn("fingerprint", F.col("tree.root"))


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text. Null or empty text yields a single empty paragraph."""

    def build_from_paragraphs(paragraphs: Column) -> Column:
        hashes = F.transform(
            paragraphs, lambda paragraph: _hash_node("paragraph", paragraph)
        )
        lengths = F.transform(paragraphs, lambda paragraph: F.length(paragraph))
        phrases = F.transform(paragraphs, _hash_phrases)
        leaves = (
            hashes.alias("paragraphs"),
            lengths.alias("chars"),
            phrases.alias("phrases"),
        )
        return bind(F.struct(*leaves), _build_tree_from_leaves)

    return bind(F.split(F.coalesce(text, F.lit("")), "\n"), build_from_paragraphs)


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the length-weighted Jaccard similarity (0 to 1) of two trees' distinct phrases.

    Differing roots add one to the denominator, so only identical texts score 1.
    """

    def count_chars(phrases: Column) -> Column:
        def add_length(acc: Column, phrase_hash: Column) -> Column:
            return acc + phrase_hash.bitwiseAND(PHRASE_CHARS_MASK)

        return F.aggregate(phrases, F.expr("0L"), add_length)

    hashes = [F.flatten(tree["phrases"]) for tree in (left, right)]
    similarity = count_chars(F.array_intersect(*hashes)) / (
        count_chars(F.array_union(*hashes)) + 1
    )
    return F.when(left["root"] == right["root"], 1.0).otherwise(similarity)


def find_first_changed_paragraph(left: Column, right: Column) -> Column:
    """Return the zero-based index of the first differing paragraph, or null if the trees are equal.

    Only paragraphs in the first differing section are compared.
    """
    trees = left, right

    def find_in_section(index: Column) -> Column:
        sections = [F.get(tree["sections"], index) for tree in trees]
        start = F.coalesce(*(section["first"] for section in sections))
        size = F.greatest(*(section["size"] for section in sections))
        return start + _first_mismatch_index(
            *(F.slice(tree["paragraphs"], start + 1, size) for tree in trees)
        )

    section_index = _first_mismatch_index(*(tree["sections"]["hash"] for tree in trees))
    return F.when(left["root"] != right["root"], bind(section_index, find_in_section))


def diff_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the paragraphs 'added' or 'removed' per `doc_id` between two fingerprinted tables.

    Each row has the `change` type, plus `section`, `paragraph` and `chars` from the version that
    contains the paragraph. Moved paragraphs are not reported. Rows with the same id are combined,
    and null ids never match.
    """
    node_dfs = [df.select("doc_id", "tree.*") for df in (before, after)]
    node_dfs = _find_unmatched_nodes(
        *(df.withColumnRenamed("root", "hash") for df in node_dfs)
    )
    node_dfs = _find_unmatched_nodes(*map(_explode_sections, node_dfs))
    removed, added = _find_unmatched_nodes(*map(_explode_paragraphs, node_dfs))
    changes = removed.withColumn("change", F.lit("removed"))
    changes = changes.unionByName(added.withColumn("change", F.lit("added")))
    return changes.select("doc_id", "change", "section", "paragraph", "chars")


def _hash_node(level: str, content: Column) -> Column:
    """Hash with a level prefix (domain separation), so a paragraph never matches a section."""
    return F.sha2(F.concat(F.lit(f"{level} "), content), 256)


def _hash_phrases(paragraph: Column) -> Column:
    def hash_phrase(phrase: Column) -> Column:
        return (
            F.xxhash64(phrase)
            .bitwiseAND(~PHRASE_CHARS_MASK)
            .bitwiseOR(F.length(phrase))
        )

    return F.transform(
        F.regexp_extract_all(paragraph, F.lit(PHRASE_PATTERN), 0), hash_phrase
    )


def _build_tree_from_leaves(leaves: Column) -> Column:
    hashes = leaves["paragraphs"]
    lengths = leaves["chars"]

    def is_section_end(position: Column) -> Column:
        is_boundary = (lengths[position - 1] == 0) | (
            hashes[position - 1] < LOW_HASH_THRESHOLD
        )
        return is_boundary | (position == F.size(hashes))

    def build_sections(ends: Column) -> Column:
        def build_section(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(ends, index - 1), F.lit(0))
            child_hashes = F.array_join(F.slice(hashes, start + 1, end - start), "")
            section_hash = _hash_node("section", child_hashes).alias("hash")
            return F.struct(
                section_hash, start.alias("first"), (end - start).alias("size")
            )

        return F.transform(ends, build_section)

    def build_tree(sections: Column) -> Column:
        root = _hash_node("root", F.array_join(sections["hash"], ""))
        leaf_cols = (
            leaves[name].alias(name) for name in ("paragraphs", "chars", "phrases")
        )
        return F.struct(root.alias("root"), sections.alias("sections"), *leaf_cols)

    ends = F.filter(F.sequence(F.lit(1), F.size(hashes)), is_section_end)
    return bind(bind(ends, build_sections), build_tree)


def _first_mismatch_index(left_hashes: Column, right_hashes: Column) -> Column:
    matches = F.zip_with(
        left_hashes, right_hashes, lambda left, right: left.eqNullSafe(right)
    )
    return F.array_position(matches, False).cast("int") - 1


def _find_unmatched_nodes(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    join_keys = ["doc_id", "hash"]
    pairs = (left, right), (right, left)
    return [
        df.join(other.select(join_keys).distinct(), join_keys, "left_anti")
        for df, other in pairs
    ]


def _explode_sections(trees: DataFrame) -> DataFrame:
    def build_section_row(section: Column, index: Column) -> Column:
        span = section["first"] + 1, section["size"]
        leaf_cols = (
            F.slice(name, *span).alias(name) for name in ("paragraphs", "chars")
        )
        section_cols = (section[name].alias(name) for name in ("hash", "first"))
        return F.struct(index.alias("section"), *section_cols, *leaf_cols)

    return trees.select("doc_id", F.inline(F.transform("sections", build_section_row)))


def _explode_paragraphs(sections: DataFrame) -> DataFrame:
    leaves = sections.select("*", F.posexplode("paragraphs").alias("nth", "leaf"))
    return leaves.selectExpr(
        "doc_id",
        "section",
        "first + nth AS paragraph",
        "chars[nth] AS chars",
        "leaf AS hash",
    )
