"""Count co-members across overlapping groups without enumerating all member pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.functions.columns import aliased_columns
from roamledger.operators.joins import join_dimension
from roamledger.operators.ranking import top_by_key
from roamledger.storage.scratch import materialize

# Number of a member's largest groups that are treated as their core groups.
_NUM_CORE_GROUPS = 8


def find_shared_memberships(df: DataFrame, group: str, member: str) -> DataFrame:
    """Return ``group``, ``member``, ``size`` and ``least_member`` for groups with 2+ members."""
    memberships = (
        df.selectExpr(f"{group} AS group", f"{member} AS member").dropna().distinct()
    )
    shared_groups = materialize(
        memberships.groupBy("group")
        .agg(*aliased_columns(size="count(*)", least_member="min(member)"))
        .filter("size > 1")
    )
    return materialize(
        join_dimension(
            memberships, shared_groups, "group", spread_by="member", how="inner"
        )
    )


def count_co_members(memberships: DataFrame) -> DataFrame:
    """Count each member's distinct co-members exactly, given :func:`find_shared_memberships` output.

    A self-join would produce 10^12 pairs for a group of a million. Instead, each member's groups
    are sorted by descending size. Members whose lists share a prefix gain the same co-members from
    the same next group, so that increment is computed once per distinct prefix, and the largest
    group is counted from its size alone. Only non-core groups are evaluated per member.
    """
    top_groups = top_by_key(
        memberships, ["member"], ["size DESC", "group"], _NUM_CORE_GROUPS, "place"
    )
    sorted_groups_expr = "sort_array(collect_list(struct(place, group))).group"
    core_groups = materialize(
        top_groups.groupBy("member").agg(
            *aliased_columns(core=sorted_groups_expr, largest="max(size)")
        )
    )

    # Each step extends the prefix of groups in `before` with either the next core group or all of
    # one member's non-core groups.
    step_expr = """IF(place > 0,
        struct(slice(core, 1, place - 1) AS before, group AS next, NULL AS rest_of),
        struct(core AS before, NULL AS next, member AS rest_of))"""
    steps = materialize(
        join_dimension(memberships, core_groups, "member", spread_by="group")
        .withColumn("place", F.expr("int(array_position(core, group))"))
        .filter("place != 1")
        .select("member", "group", *aliased_columns(step=step_expr))
    )
    co_members = memberships.selectExpr("group", "member AS fellow")
    candidates = join_dimension(
        co_members,
        steps.select("step", "group").distinct(),
        "group",
        spread_by="fellow",
        how="inner",
    )
    step_increments = materialize(
        candidates.selectExpr("step", "fellow", "explode(step.before) AS group")
        .join(
            co_members.withColumn("reached", F.lit(True)), ["group", "fellow"], "left"
        )
        .groupBy("step", "fellow")
        .agg(*aliased_columns(is_new="count(reached) = 0"))
        .groupBy("step")
        .agg(*aliased_columns(gain="count_if(is_new)"))
    )
    member_increments = join_dimension(
        steps.select("member", "step").distinct(),
        step_increments,
        "step",
        spread_by="member",
    )
    largest_group_counts = core_groups.selectExpr("member", "largest - 1 AS gain")
    partial_counts = largest_group_counts.union(
        member_increments.select("member", "gain")
    )
    return partial_counts.groupBy("member").agg(*aliased_columns(fellows="sum(gain)"))
