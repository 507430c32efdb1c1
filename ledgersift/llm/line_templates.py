"""Removes boilerplate lines by mining their templates with a fixed-depth parse tree (He et al., 2017).

A token containing a digit is a variable field. The tree groups lines into leaves by token count and
then by leading tokens. Within a leaf, a token that is infrequent at its position is also a variable
field. Using frequency counts instead of the usual line-by-line merging makes the templates
independent of line order, and allows a large leaf to be distributed across the cluster.

The first pass finds the dominant templates of each leaf. The remaining lines are recounted and split
into branches until no new recurring template is found, so a leaf can hold any number of templates.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.llm.corpus import texts, wrap_rows_with_doc_key
from ledgersift.operators.columns import with_columns_no_pushdown
from ledgersift.operators.group_sizes import SMALL_GROUP
from ledgersift.operators.joins import HEAVY_ROWS, join_groups
from ledgersift.session import get_shuffle_partitions
from ledgersift.workspace import materialize, release

WILDCARD = "<*>"

_NUMBERED_TOKEN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_PLAIN_TOKEN = r"(?<!\S)[^\s0-9]++(?!\S)"
# A shape is a line with its digit-containing tokens masked. Token-level processing runs once per distinct shape.
_SHAPE = ["leaf", "shape"]


@dataclass(frozen=True)
class TemplateTree:
    """Finds and drops lines whose template occurs in at least `min_documents` distinct texts.

    `depth` is the number of leading tokens that determine the leaf. A token is fixed if it occurs at the same
    position in at least `min_documents` texts and at least `fixed_share` of the texts in its leaf. A line's
    other tokens become wildcards only if at least a `similarity` fraction of its tokens, and at least
    `depth + 2`, are fixed; otherwise the line must recur exactly. So must a line in which every token contains
    a digit. With `keep_first`, the first text containing a template keeps the matching lines, so that no
    content is removed from the corpus entirely.

    `fixed_share` does not apply to lines still left without a recurring template. From its tokens with a support
    of at least `min_documents` among those lines, each line selects the required number of fixed tokens in four
    ways: the first, the last, the least frequent and the most frequent. Each selection is a branch. A branch
    shared by at least `min_documents` texts yields a template, with wildcards at the positions where its lines
    differ. The remaining lines are recounted until no branch recurs.

    Lines are split on line feeds, and blank lines are always kept. Duplicate texts count once and are treated
    identically, so duplicate rows do not turn their own lines into boilerplate. A null text stays null and a text
    that loses all its lines becomes empty. Ids may be null or duplicated; nulls sort first. Texts and lines are
    never truncated. Other columns may have any name, and empty input produces empty output.
    """

    min_documents: int = 5
    depth: int = 2
    similarity: float = 0.5
    fixed_share: float = 0.2
    keep_first: bool = False

    def clean_texts(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_lines`, the zero-based `dropped_lines` and the cleaned `text` for each row."""
        return self._rewritten(documents.select("doc_id", "text")).select(
            "doc.doc_id", "n_lines", "dropped_lines", "text"
        )

    def drop_lines(self, documents: DataFrame) -> DataFrame:
        """Remove boilerplate lines from `text` and update `n_chars` if present, preserving all rows and columns."""
        row = F.col("row").withField("text", F.col("text"))
        if "n_chars" in documents.columns:
            row = row.withField(
                "n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)
            )
        return self._rewritten(documents).select(row.alias("row")).select("row.*")

    def templates(self, documents: DataFrame) -> DataFrame:
        """Return each recurring `template` string with its counts of distinct `texts` and matching `lines`."""
        shapes, lines = self._parse(documents)
        template_lookup = shapes.select("template_id", "template").distinct()
        return (
            self._recurring(lines)
            .join(template_lookup, "template_id")
            .select("template", "texts", "lines")
        )

    def _rewritten(self, documents: DataFrame) -> DataFrame:
        _, lines = self._parse(documents)
        should_drop = F.col("lines").isNotNull()
        if self.keep_first:
            should_drop &= F.col("text_hash") != F.col("first.text_hash")
        boilerplate_lines = join_groups(
            lines, self._recurring(lines), ["template_id"], "lines", where=should_drop
        )
        dropped_by_doc = boilerplate_lines.groupBy("doc").agg(
            F.array_sort(F.collect_set("line_no")).alias("dropped_lines")
        )

        rows = with_columns_no_pushdown(
            wrap_rows_with_doc_key(documents).join(dropped_by_doc, "doc", "left"),
            {"lines": F.split("row.text", "\n")},
        )
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.array_size("lines") - 1), "dropped_lines"
        )
        cleaned_text = F.array_join(
            F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]),
            "\n",
        )
        return rows.select(
            "doc",
            "row",
            F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
            F.coalesce("dropped_lines", F.array()).alias("dropped_lines"),
            F.when(F.col("dropped_lines").isNull(), F.col("row.text"))
            .otherwise(cleaned_text)
            .alias("text"),
        )

    def _recurring(self, lines: DataFrame) -> DataFrame:
        agg_exprs = (
            F.count_distinct("text_hash").alias("texts"),
            F.count("*").alias("lines"),
            F.min("doc").alias("first"),
        )
        template_stats = lines.groupBy("template_id").agg(
            *agg_exprs, F.bool_or("on_branch").alias("on_branch")
        )
        # A branch still counts as recurring even if most of its lines are assigned to a more specific template.
        return template_stats.where(
            F.col("on_branch") | (F.col("texts") >= self.min_documents)
        ).drop("on_branch")

    def _parse(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return shapes with their templates and lines with their `template_id`, for leaves that meet `min_documents`."""
        corpus = texts(documents)
        exploded = corpus.select(
            "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        exploded = with_columns_no_pushdown(
            exploded, {"tokens": _tokenize_line(F.col("line"))}
        ).where(F.size("tokens") > 0)
        leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, self.depth))
        lines = materialize(
            exploded.select(
                "doc",
                "doc.text_hash",
                "line_no",
                leaf.alias("leaf"),
                F.xxhash64("tokens").alias("shape"),
            )
        )
        shapes = materialize(
            lines.groupBy(*_SHAPE).agg(
                F.count_distinct("text_hash").alias("texts"),
                F.count("*").alias("copies"),
                F.min(F.struct("doc", "line_no")).alias("example"),
            )
        )
        leaves = shapes.groupBy("leaf").agg(
            F.sum("texts").alias("leaf_texts"), F.count("*").alias("leaf_shapes")
        )
        has_min_support = F.col("leaf_texts") >= self.min_documents
        # Materialize first so the unfiltered shapes and their shuffle files are released before the texts are shuffled.
        candidate_shapes = materialize(
            join_groups(
                shapes,
                leaves.where(has_min_support),
                ["leaf"],
                "leaf_shapes",
                where=has_min_support,
            )
        )
        release(shapes)
        tokenized_shapes = materialize(_with_tokens(candidate_shapes, corpus))

        dominant_templates, first_pass_lines = _assign_template_ids(
            lines, self._generalize(tokenized_shapes)
        )
        release(lines, candidate_shapes)
        branches = self._recurring_branches(
            self._unsettled(tokenized_shapes, first_pass_lines)
        )
        release(tokenized_shapes)
        if not branches:
            return dominant_templates, first_pass_lines

        joined = dominant_templates.join(
            _select_closest_templates(reduce(DataFrame.union, branches)), _SHAPE, "left"
        )
        template_columns = F.coalesce("closest", "template").alias(
            "template"
        ), F.isnotnull("closest").alias("on_branch")
        templates, assigned_lines = _assign_template_ids(
            first_pass_lines, joined.select(*_SHAPE, "copies", *template_columns)
        )
        release(dominant_templates, first_pass_lines, *branches)
        return templates, assigned_lines

    def _generalize(self, shapes: DataFrame) -> DataFrame:
        """Derive each shape's template from the frequent tokens in its leaf."""
        min_support = F.greatest(
            F.lit(self.min_documents), self.fixed_share * F.col("leaf_texts")
        )
        shapes = _with_common_tokens(shapes, F.col("texts"), min_support).withColumn(
            "fixed", F.col("common.at")
        )

        tokens = F.col("tokens")
        variable_positions = F.array_except(
            F.sequence(F.lit(0), F.size(tokens) - 1), "fixed"
        )
        parts = F.concat(
            F.transform(
                "fixed",
                lambda position: F.struct(
                    position.alias("at"), tokens[position].alias("token")
                ),
            ),
            F.transform(
                variable_positions,
                lambda position: F.struct(
                    position.alias("at"), F.lit(WILDCARD).alias("token")
                ),
            ),
        )
        is_similar = F.array_size("fixed") >= self._least_fixed(tokens)
        template = F.array_join(
            F.when(is_similar, F.sort_array(parts)["token"]).otherwise(tokens), " "
        )
        shape_templates = shapes.select(*_SHAPE, "copies", template.alias("template"))
        return shape_templates.withColumn("on_branch", F.lit(False))

    def _least_fixed(self, tokens: Column) -> Column:
        return F.greatest(
            F.lit(self.depth + 2), F.ceil(self.similarity * F.size(tokens)).cast("int")
        )

    def _unsettled(self, shapes: DataFrame, lines: DataFrame) -> DataFrame:
        """Return shapes with a digit-free token but no recurring template. `holders` lists their text hashes (fewer than `min_documents`)."""
        unmatched_lines = join_groups(
            lines,
            self._recurring(lines),
            ["template_id"],
            "lines",
            where=F.col("lines").isNull(),
        )
        text_hashes = unmatched_lines.groupBy(*_SHAPE).agg(
            F.collect_set("text_hash").alias("holders")
        )
        shapes_with_words = shapes.where(~F.col("tokens")[0].rlike("[0-9]"))
        return shapes_with_words.select(*_SHAPE, "leaf_shapes", "tokens").join(
            text_hashes, _SHAPE
        )

    def _recurring_branches(self, shapes: DataFrame) -> list[DataFrame]:
        """Return the shapes on each recurring `branch`, one DataFrame per pass. Each pass excludes earlier matches."""
        matches, remaining = [], materialize(shapes)
        while True:
            branched = materialize(self._with_branches(remaining))
            members = branched.select(
                *_SHAPE, "tokens", "holders", F.explode("branches").alias("branch")
            )
            agg_exprs = F.count_distinct("holder").alias("texts"), F.count("*").alias(
                "weight"
            )
            branch_stats = (
                members.select("branch", F.explode("holders").alias("holder"))
                .groupBy("branch")
                .agg(*agg_exprs)
            )
            is_recurring = F.col("texts") >= self.min_documents
            recurring = materialize(branch_stats.where(is_recurring))
            if recurring.isEmpty():
                release(remaining, branched, recurring)
                return matches
            matched_shapes = join_groups(
                members.drop("holders"),
                recurring,
                ["branch"],
                "weight",
                where=is_recurring,
            )
            matches.append(materialize(matched_shapes.drop("texts", "weight")))
            previous = remaining
            remaining = materialize(
                branched.drop("branches").join(matches[-1], _SHAPE, "left_anti")
            )
            release(previous, branched, recurring)

    def _with_branches(self, shapes: DataFrame) -> DataFrame:
        """Filter to shapes with enough common tokens for a template, and add the hashes of their `branches`."""
        with_common = _with_common_tokens(
            shapes, F.size("holders"), F.lit(self.min_documents)
        )
        common_tokens = F.filter("common", lambda token: token.at >= self.depth)
        orderings = {
            "by_position": F.sort_array(
                F.transform(common_tokens, lambda token: token.dropFields("support"))
            )["field"],
            "by_support": F.sort_array(common_tokens)["field"],
        }

        n_required = self._least_fixed(F.col("tokens")) - self.depth
        token_slices = [
            F.slice(ordering, start, n_required)
            for ordering in orderings
            for start in (1, -n_required)
        ]
        branches = F.array_distinct(
            F.array(
                *(F.xxhash64(F.sort_array(token_slice)) for token_slice in token_slices)
            )
        )
        candidates = with_common.where(F.size(common_tokens) >= n_required).withColumns(
            orderings
        )
        return candidates.select(*shapes.columns, branches.alias("branches"))


def _with_common_tokens(
    shapes: DataFrame, text_count: Column, min_support: Column
) -> DataFrame:
    """Add a `common` column listing each shape's tokens that reach `min_support` at their position within the leaf.

    Each entry has the token's `support` (the sum of `text_count`), position `at` and hash `field`. The larger the
    corpus, the more ordinary lines share a leaf by chance, and shuffling one row per token takes many times the
    size of the text. Small leaves are therefore counted within one task, and only large leaves are shuffled by token.
    """

    def explode_tokens(df: DataFrame, *extra_columns: Column) -> DataFrame:
        exploded = df.select("*", F.posexplode("tokens").alias("at", "token"))
        return exploded.select(
            *_SHAPE,
            "at",
            F.xxhash64("leaf", "at", "token").alias("field"),
            *extra_columns
        )

    is_small = (F.col("leaf_shapes") < HEAVY_ROWS) & (
        F.col("leaf_shapes") * F.size("tokens") <= SMALL_GROUP
    )
    support_columns = (text_count.alias("texts"), min_support.alias("enough"))
    token = F.struct("support", "at", "field")
    is_common = F.col("support") >= F.col("enough")
    is_first = F.col("at") == 0

    # Attach the shape's columns to its first token to avoid a join, which would shuffle them again.
    small_leaves = shapes.where(is_small).repartition(
        get_shuffle_partitions(shapes.sparkSession), "leaf"
    )
    small_result = (
        explode_tokens(
            small_leaves,
            *support_columns,
            F.when(is_first, F.struct(*shapes.columns)).alias("row")
        )
        .withColumn("support", F.sum("texts").over(Window.partitionBy("field", "leaf")))
        .where(is_common | is_first)
        .groupBy(*_SHAPE)
        .agg(
            F.first("row", ignorenulls=True).alias("row"),
            F.collect_list(F.when(is_common, token)).alias("common"),
        )
    )

    large_leaves = shapes.where(~is_small)
    agg_exprs = (
        F.sum("texts").alias("support"),
        F.max("enough").alias("enough"),
        F.count("*").alias("shapes"),
    )
    token_stats = (
        explode_tokens(large_leaves, *support_columns).groupBy("field").agg(*agg_exprs)
    )
    common_tokens = join_groups(
        explode_tokens(large_leaves),
        token_stats.where(is_common),
        ["field"],
        "shapes",
        where=is_common,
    )
    large_result = large_leaves.join(
        common_tokens.groupBy(*_SHAPE).agg(F.collect_list(token).alias("common")),
        _SHAPE,
        "left",
    )
    return small_result.select("row.*", "common").unionByName(large_result)


def _select_closest_templates(members: DataFrame) -> DataFrame:
    """Select each shape's `closest` template: the one with the fewest wildcards among its branches."""
    branch_tokens = members.select(
        "branch", F.posexplode("tokens").alias("at", "token")
    )
    token_or_wildcard = F.when(
        F.min("token") == F.max("token"), F.min("token")
    ).otherwise(WILDCARD)
    positions = branch_tokens.groupBy("branch", "at").agg(
        token_or_wildcard.alias("token"), F.count("*").alias("shapes")
    )
    templates = positions.groupBy("branch").agg(
        F.count_if(F.col("token") == WILDCARD).alias("fields"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("at", "token")))["token"], " "
        ).alias("template"),
        F.max("shapes").alias("shapes"),
    )
    candidates = join_groups(
        members.select(*_SHAPE, "branch"), templates, ["branch"], "shapes"
    )
    return candidates.groupBy(*_SHAPE).agg(
        F.min(F.struct("fields", "template"))["template"].alias("closest")
    )


def _assign_template_ids(
    lines: DataFrame, shapes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add `template_id` to `shapes` and their matching `lines`, and materialize both. Unmatched lines are dropped."""
    shapes = materialize(shapes.withColumn("template_id", F.unhex(F.md5("template"))))
    lines = lines.select("doc", "text_hash", "line_no", *_SHAPE)
    assigned_lines = join_groups(
        lines,
        shapes.drop("template"),
        _SHAPE,
        "copies",
        where=F.col("copies").isNotNull(),
    )
    return shapes, materialize(assigned_lines.drop("copies"))


def _tokenize_line(line: Column) -> Column:
    should_mask = line.rlike("[0-9]") & line.rlike(_PLAIN_TOKEN)
    masked = F.when(
        should_mask, F.regexp_replace(line, _NUMBERED_TOKEN, WILDCARD)
    ).otherwise(line)
    return F.regexp_extract_all(masked, F.lit(r"\S+"), 0)


def _with_tokens(shapes: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add `tokens` to each shape by looking up its example line in `corpus` and tokenizing it."""
    shape_list = F.collect_list(
        F.struct(
            *_SHAPE, "texts", "leaf_texts", "leaf_shapes", "copies", "example.line_no"
        )
    )
    examples = shapes.groupBy(F.col("example.doc").alias("doc")).agg(
        shape_list.alias("wanted")
    )
    example_docs = with_columns_no_pushdown(
        corpus.dropDuplicates(["doc"]).join(examples, "doc"),
        {"lines": F.split("text", "\n")},
    )
    shapes_with_lines = F.transform(
        "wanted", lambda shape: shape.withField("line", F.col("lines")[shape.line_no])
    )
    return (
        example_docs.select(F.inline(shapes_with_lines))
        .withColumn("tokens", _tokenize_line(F.col("line")))
        .drop("line", "line_no")
    )
