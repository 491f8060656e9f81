"""Row filters, member lists and the dashboard's cross-filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F





def filter_member_table(df: DataFrame, members: DataFrame, on: str, member_col: str = "member") -> DataFrame:
    """Keep rows whose ``on`` value equals a member listed in another DataFrame.

    A left semi join keeps every matching row once, whatever the number of equal members;
    NULL never matches. The planner broadcasts the member list when it is small.
    """
    keys = members.select(F.col(member_col).alias("_member")).where(F.col("_member").isNotNull())
    return df.join(keys, df[on] == keys["_member"], "left_semi")


def cross_filter(df: DataFrame, selection: DataFrame | None, on: str = "community_area_name",
                 member_col: str = "member") -> DataFrame:
    """Rows that a selection of members on one sheet leaves for the other sheets.

    ``None`` (nothing clicked) leaves every row; a selected name that matches nothing adds nothing.
    """
    return df if selection is None else filter_member_table(df, selection, on, member_col)


def sheet_members(sheet_filters: DataFrame, filter_name: str) -> DataFrame:
    """Members of one saved filter state, with their position."""
    return (sheet_filters.where(F.col("filter_name") == filter_name)
            .select("member", "position"))
