"""Filter URLs with static rules and a per-host tree of path templates, using only Spark's built-in functions.

Numbers and opaque ids in a path are replaced with placeholders. The tree is then built one level at a
time. Sibling branches with similar label distributions, or too few labels to test, are merged into the
wildcard `*`; the others keep their literal segment. A URL's template is its path through the tree,
such as `/ads/*/{n}.html`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from termwise.functions.columns import exprs, literal
from termwise.llm.corpus import store
from termwise.llm.expressions import lower_ascii
from termwise.operators.joins import join_dimension

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_OPAQUE_ID_PATTERN = r"(?<=/)(?=[a-fA-F-]*+[0-9])[0-9a-fA-F-]{16,}+(?![^/.])"


class Rule(NamedTuple):
    """An allow or block rule for URLs on a lowercase `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TreeOptions:
    """Options for building the template tree and blocking templates.

    A branch keeps its literal segment if it has at least `min_labels` labeled URLs and either its
    fraction of bad labels differs from its siblings' by more than `min_z` standard errors, or the
    siblings have too few labels to compare. `levels` is the maximum depth; the last level treats the
    rest of the path as one segment. A template's purity is its fraction of bad labels after adding a
    pseudocount of `smoothing` to each class. Templates with a purity of at least `max_purity` are blocked.
    """

    min_labels: int = 5
    min_z: float = 2.58
    levels: int = 6
    smoothing: float = 1.0
    max_purity: float = 0.85


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), options: TreeOptions = TreeOptions()
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, `rule`, `verdict`, `template` and template `purity`.

    `pages` must have `page_id`, `url` and the label `is_bad`, which is null if unknown; other columns
    are ignored. The longest matching rule applies, with ties broken by rule order, and its verdict
    also overrides the page's label. If no rule matches, a page is blocked when its template is blocked.

    A URL that is null or lacks `://` has an empty host and path. A template with no labels has
    purity 0.5. Duplicate rows and rows with a null id are each counted and produce an output row.
    Empty input produces empty output.
    """
    parsed_df = (
        pages.selectExpr(
            "page_id",
            "is_bad",
            f"{lower_ascii(_url_part_sql(1))} AS host",
            f"{_url_part_sql(2)} AS path",
        )
        .selectExpr("*", f"{_longest_matching_rule_sql(rules)} AS rule")
        .selectExpr(
            "* EXCEPT (is_bad)",
            "coalesce(rule.verdict = 'block', is_bad) AS is_bad",
            f"regexp_replace(regexp_replace(path, r'{_OPAQUE_ID_PATTERN}', '{{id}}'), '[0-9]+', '{{n}}') AS shape",
        )
    )
    urls_df = store(parsed_df, "urls")
    shapes_df = _with_templates(
        urls_df.groupBy("host", "shape").agg(
            *exprs("count(is_bad) AS labels", "count_if(is_bad) AS bad")
        ),
        options,
    )
    purity_sql = f"(sum(bad) + {options.smoothing}D) / (sum(labels) + 2 * {options.smoothing}D) AS purity"
    templates_df = shapes_df.groupBy("host", "template").agg(*exprs(purity_sql))
    scored_shapes_df = store(
        join_dimension(
            shapes_df.select("host", "shape", "template"),
            templates_df,
            ["host", "template"],
        ),
        "templates",
    )
    return join_dimension(urls_df, scored_shapes_df, ["host", "shape"]).selectExpr(
        "page_id",
        "host",
        "path",
        "rule.name AS rule",
        f"coalesce(rule.verdict, IF(purity >= {options.max_purity}D, 'block', 'allow')) AS verdict",
        "template",
        "purity",
    )


def _with_templates(shapes_df: DataFrame, options: TreeOptions) -> DataFrame:
    """Build the trees for all hosts at once, appending one segment per level to each shape's `template`."""
    segments_sql = f"split(substr(shape, 2), '/', {options.levels}) AS segments"
    shapes_df = store(
        shapes_df.selectExpr("*", segments_sql, "'' AS template"), "shapes"
    )
    for level in range(shapes_df.selectExpr("max(size(segments))").first()[0] or 0):
        segments_df = shapes_df.selectExpr("*", f"get(segments, {level}) AS segment")
        significant_df = _find_significant_branches(
            segments_df.where("segment IS NOT NULL"), options
        )
        suffix_sql = "IF(segment IS NULL, '', concat('/', IF(is_named, segment, '*')))"
        next_level_df = join_dimension(
            segments_df, significant_df, ["host", "template", "segment"], "left"
        ).selectExpr(
            "host",
            "shape",
            "labels",
            "bad",
            "segments",
            f"concat(template, {suffix_sql}) AS template",
        )
        shapes_df = store(next_level_df, "shapes")
    return shapes_df


def _find_significant_branches(
    segments_df: DataFrame, options: TreeOptions
) -> DataFrame:
    """Return the branches that differ from their siblings by a two-proportion z-test, or whose siblings have too few labels."""
    branches_df = segments_df.groupBy("host", "template", "segment").agg(
        *exprs("sum(labels) AS labels", "sum(bad) AS bad")
    )
    parents_df = segments_df.groupBy("host", "template").agg(
        *exprs("sum(labels) AS all_labels", "sum(bad) AS all_bad")
    )
    difference_sql = "try_divide(bad, labels) - try_divide(all_bad - bad, others)"
    variance_sql = (
        "pooled * (1 - pooled) * (try_divide(1, labels) + try_divide(1, others))"
    )
    return (
        join_dimension(
            branches_df.where(f"labels >= {options.min_labels}"),
            parents_df,
            ["host", "template"],
        )
        .selectExpr(
            "*",
            "all_labels - labels AS others",
            "try_divide(all_bad, all_labels) AS pooled",
        )
        .where(
            f"others < {options.min_labels} OR abs({difference_sql}) > {options.min_z}D * sqrt({variance_sql})"
        )
        .selectExpr("host", "template", "segment", "true AS is_named")
    )


def _url_part_sql(group: int) -> str:
    return f"regexp_extract(coalesce(url, ''), '{_HOST_AND_PATH_PATTERN}', {group})"


def _longest_matching_rule_sql(rules: Sequence[Rule]) -> str:
    """Build SQL for the `name` and `verdict` of the longest rule matching `host` and `path`, or null if none matches."""
    match_exprs = (
        f"IF(endswith(concat('.', host), {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)}),"
        f" named_struct('name', {literal(rule.host + rule.path)}, 'verdict', {literal(rule.verdict)}), NULL)"
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return f"coalesce({', '.join([*match_exprs, 'CAST(NULL AS struct<name: string, verdict: string>)'])})"
