"""Reports that follow people across their accounts and devices.

The sign-in log says which account was used on which device from when on.
Accounts that share a device, directly or through others, form a group; a
purchase can then be credited to an open by any account of the buyer's group,
or split by the platform the buyer was using.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath import config
from clickpath.functions.money import exact_sum
from clickpath.operators.components import connected_components
from clickpath.operators.projection import join_purchases, session_attributions
from clickpath.operators.metrics import confirmed
from clickpath.operators.scan import ordered_scan, time_chunk
from clickpath.operators.sessions import used_events, with_attributes, with_open_attributes
from clickpath.rounds import RoundTable
from clickpath.sources.readers import type_purchases

# The accounts of one device are compared in so many cells before the cells are.
CELLS = 1000


def account_links(sign_ins: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all accounts of each device, no more than two per account.

    ``sign_ins`` has distinct ``userId`` and ``deviceId``.  Accounts are linked
    to the smallest one of their cell, and that one to the smallest of the
    device, so even a device that serves everybody is spread over many tasks.
    """
    placed = sign_ins.where(F.col("deviceId").isNotNull()).select(
        "deviceId", F.pmod(F.xxhash64("userId"), F.lit(CELLS)).alias("cell"), F.col("userId").alias("a")
    )
    in_cell = placed.groupBy("deviceId", "cell").agg(F.min("a").alias("b"))
    on_device = in_cell.groupBy("deviceId").agg(F.min("b").alias("low"))
    return (
        placed.join(in_cell, ["deviceId", "cell"])
        .select("a", "b")
        .union(in_cell.join(on_device, "deviceId").select("b", "low"))
        .where("a <> b")
    )


def account_groups(sign_ins: DataFrame) -> DataFrame:
    """``userId`` and ``groupId``, the smallest account of its group, for every account that signed in."""
    pairs = sign_ins.where(F.col("userId").isNotNull()).select("userId", "deviceId").distinct()
    groups = connected_components(account_links(pairs)).toDF("userId", "groupId")
    return (
        pairs.select("userId")
        .distinct()
        .join(groups, "userId", "left")
        .select("userId", F.coalesce("groupId", "userId").alias("groupId"))
    )


def linked_accounts(sign_ins: DataFrame) -> DataFrame:
    """Each account's group, with how many accounts and devices the group has.

    Sign-ins without an account are ignored.  Ids are compared exactly.
    Columns: userId, groupId, accounts, devices.
    """
    groups = RoundTable("account-groups").write(account_groups(sign_ins))
    accounts = groups.groupBy("groupId").agg(F.count(F.lit(1)).alias("accounts"))
    devices = (
        sign_ins.join(groups, "userId")
        .select("groupId", "deviceId")
        .distinct()
        .groupBy("groupId")
        .agg(F.count("deviceId").alias("devices"))
    )
    return (
        groups.join(accounts.join(devices, "groupId"), "groupId")
        .select("userId", "groupId", "accounts", "devices")
    )


def cross_account_attribution(
    raw_clicks: DataFrame,
    raw_purchases: DataFrame,
    sign_ins: DataFrame,
    chunk_seconds: int = config.DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Credit purchases to the latest open before them by any account of the buyer's group.

    The events of a group are one order: by time, opens first, then event id,
    user and attribute text.  Purchase events before the group's first open are
    dropped.  The rows join billing as in the session-level projection.
    Columns: purchaseId, userId (the buyer), openUserId, campaignId,
    channelId, billingCost, isConfirmed.
    """
    events = (
        used_events(raw_clicks)
        .join(account_groups(sign_ins), "userId", "left")
        .withColumn("groupId", F.coalesce("groupId", "userId"))
    )
    opened = F.struct(
        F.col("userId").alias("openUserId"), F.col("attributesText").alias("openAttributes")
    )
    scanned = ordered_scan(
        events,
        key=["groupId"],
        order=[F.col(c) for c in ("eventTime", "typeRank", "eventId", "userId", "attributesText")],
        chunk=time_chunk("eventTime", chunk_seconds),
        lasts={"open": F.when(F.col("isOpen"), opened)},
    )
    credited = scanned.where(~F.col("isOpen") & F.col("open").isNotNull())
    attributions = with_open_attributes(with_attributes(credited)).select(
        "purchaseId",
        "userId",
        "open.openUserId",
        F.col("openCampaignId").alias("campaignId"),
        F.col("openChannelId").alias("channelId"),
    )
    billing = type_purchases(raw_purchases).select("purchaseId", "billingCost", "isConfirmed")
    return attributions.join(billing, "purchaseId")


def latest_before(
    rows: DataFrame,
    changes: DataFrame,
    key: list[str],
    time: str,
    changed_at: str,
    ties: list[str],
    values: list[str],
    chunk_seconds: int = config.DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Add to each row the ``values`` of the latest change at or before its time (an as-of join).

    Both tables go through one ordered scan over the key, so a key with a huge
    history is cut into time chunks instead of meeting in one task.

    Args:
        rows: the rows to extend; all are kept, with nulls where no change came before.
        changes: the log of changes, ``changed_at`` being their time.  Changes
            whose key or time is null are ignored.
        key: columns that both tables have.  In ``rows`` they must not be null.
        time: time column of ``rows``, not null.
        ties: columns of ``changes`` that order changes of the same time; the
            greatest wins, null being lowest.
        values: columns of ``changes`` to add.
    """
    known = F.lit(True)
    for column in (*key, changed_at):
        known &= F.col(column).isNotNull()
    row = F.struct(*rows.columns)
    change = F.struct(*values)
    # A change sorts before rows of the same time, so that they see it.
    log = changes.where(known).select(
        *key,
        F.col(changed_at).alias("at"),
        F.lit(0).alias("kind"),
        *[F.col(c).alias(f"tie{i}") for i, c in enumerate(ties)],
        change.alias("change"),
    )
    asked = rows.select(*key, F.col(time).alias("at"), F.lit(1).alias("kind"), row.alias("row"))
    both = log.unionByName(asked, allowMissingColumns=True)
    scanned = ordered_scan(
        both,
        key=key,
        order=[F.col(c) for c in ("at", "kind", *[f"tie{i}" for i in range(len(ties))])],
        chunk=time_chunk("at", chunk_seconds),
        lasts={"latest": F.col("change")},
    )
    return scanned.where("kind = 1").select("row.*", *[f"latest.{v}" for v in values])


def platform_name(platform: Column | str) -> Column:
    """A platform in lower case without outer spaces; null if nothing is left."""
    name = F.lower(F.trim(platform))
    return F.when(name != "", name)


def platform_attribution(raw_clicks: DataFrame, raw_purchases: DataFrame, sign_ins: DataFrame) -> DataFrame:
    """Confirmed purchases and revenue by platform, campaign and channel.

    A purchase's platform is that of its user's latest sign-in at or before the
    purchase event; of sign-ins at the same time the largest device counts,
    then the greatest platform.  It is null without such a sign-in.
    Columns: platform, campaignId, channelId, purchases, revenue.
    """
    placed = latest_before(
        session_attributions(raw_clicks),
        sign_ins.withColumn("platform", platform_name("platform")),
        key=["userId"],
        time="eventTime",
        changed_at="signedInAt",
        ties=["deviceId", "platform"],
        values=["platform"],
    )
    return (
        confirmed(join_purchases(placed, type_purchases(raw_purchases), keep=("platform",)))
        .groupBy("platform", "campaignId", "channelId")
        .agg(F.count(F.lit(1)).alias("purchases"), exact_sum("billingCost").alias("revenue"))
    )
