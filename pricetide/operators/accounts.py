"""Accounts and sessions: profile views, session validity, sign-ups, logins and profile edits.

Command logs are applied as set operations: "the last non-NULL value per key
by sequence number" is a ``max_by`` aggregate, and "first accepted per key"
is a ``min`` aggregate, both with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.columns import ntz

from pricetide.functions.columns import strip_unicode
from pricetide.schemas import DEFAULT_AS_OF

ID_MASK = 0x7FFFFFFFFFFFFFFF
SESSION_DAYS = 7
PROFILE_FIELDS = ("full_name", "email", "phone_number")


def _ts(value: _dt.datetime):
    return ntz(value)


def profile_view(profile: DataFrame) -> DataFrame:
    """Public profile fields: missing text as '' and an avatar URL for a non-empty photo path."""
    photo = F.col("photo_path")
    return profile.select(
        "user_id", "username",
        *[F.coalesce(c, F.lit("")).alias(c) for c in PROFILE_FIELDS],
        F.when(photo.isNotNull() & (photo != ""),
               F.concat(F.lit("/uploads/avatars/"), photo)).alias("photo_url"))


def valid_sessions(sessions: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sessions with ``expired_at >= as_of`` (equality is valid, NULL is not)."""
    return sessions.filter(F.col("expired_at") >= _ts(as_of))


def resolve_users(sessions: DataFrame, profile: DataFrame,
                  as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each valid session with the user id and username of its exact-username profile."""
    valid = valid_sessions(sessions, as_of).select("session_id", "username")
    return valid.join(profile.select("user_id", "username"), "username").select(
        "session_id", "user_id", "username")


def purge_sessions(sessions: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF
                   ) -> tuple[DataFrame, DataFrame]:
    """``(kept, purged)``: sessions expired strictly before ``as_of`` are purged; NULL expiry is kept."""
    expired = F.coalesce(F.col("expired_at") < _ts(as_of), F.lit(False))
    return sessions.filter(~expired), sessions.filter(expired)


def _commands(events: DataFrame, action: str) -> DataFrame:
    """Rows of one action, one per sequence number (repeated deliveries are copies)."""
    return events.filter(F.col("action") == action).dropDuplicates(["seq"])


def new_user_id(username) -> F.Column:
    """Stable positive id of a new account, derived from its username."""
    return F.xxhash64(F.lit("profile"), username).bitwiseAND(F.lit(ID_MASK))


def accepted_signups(events: DataFrame, profile: DataFrame) -> DataFrame:
    """Sign-ups that create an account: the first (by seq) per exact username not already taken."""
    signups = _commands(events, "signup").filter(F.col("username").isNotNull())
    fresh = signups.join(profile.select("username"), "username", "left_anti")
    first = fresh.groupBy("username").agg(
        F.min_by(F.struct("seq", "full_name", "event_at"), F.col("seq")).alias("s"))
    return first.select("username", F.col("s.seq").alias("seq"),
                        F.nullif(F.col("s.full_name"), F.lit("")).alias("full_name"),
                        F.col("s.event_at").alias("created_at"))


def merge_accounts(events: DataFrame, profile: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, outcomes)``: new account rows and one accepted/refused row per sign-up."""
    accepted = accepted_signups(events, profile)
    rows = accepted.select("username", "full_name", "created_at",
                           new_user_id(F.col("username")).alias("user_id"))
    outcomes = _commands(events, "signup").select("seq").join(
        accepted.select("seq", F.lit("accepted").alias("status")), "seq", "left").select(
        "seq", F.coalesce("status", F.lit("refused")).alias("status"))
    return rows, outcomes


def new_profile_rows(accepted: DataFrame) -> DataFrame:
    """Accepted sign-ups shaped as profile rows, ready to append."""
    return accepted.select("user_id", "username", "full_name",
                           F.lit(None).cast("string").alias("email"),
                           F.lit(None).cast("string").alias("phone_number"),
                           F.lit(None).cast("string").alias("photo_path"), "created_at")


def current_sessions(events: DataFrame, profile: DataFrame) -> DataFrame:
    """Replay of logins and logouts: each user's newest valid login, unless logged out in time.

    A login counts when its username has a profile or an accepted sign-up
    with a smaller seq; it replaces the user's sessions.  A later logout of
    that session removes it when the session had not expired at logout time.
    """
    logins = _commands(events, "login")
    signed = accepted_signups(events, profile).select("username", F.col("seq").alias("_signup_seq"))
    known = logins.join(profile.select("username").withColumn("_has_profile", F.lit(True)),
                        "username", "left").join(signed, "username", "left")
    valid = known.filter(F.col("_has_profile").isNotNull()
                         | (F.col("_signup_seq") < F.col("seq")))
    newest = valid.groupBy("username").agg(
        F.max_by(F.struct("seq", "session_id", "event_at"), F.col("seq")).alias("l"))
    sessions = newest.select(
        "username", F.col("l.seq").alias("login_seq"), F.col("l.session_id").alias("session_id"),
        F.col("l.event_at").alias("created_at"),
        (F.col("l.event_at") + F.expr(f"INTERVAL {SESSION_DAYS} DAYS")).alias("expired_at"))
    logouts = _commands(events, "logout").select(
        "session_id", F.col("seq").alias("out_seq"), F.col("event_at").alias("out_at"))
    ended = sessions.join(logouts, "session_id").filter(
        (F.col("out_seq") > F.col("login_seq")) & (F.col("expired_at") >= F.col("out_at"))
    ).select("session_id", "login_seq").distinct()
    return sessions.join(ended, ["session_id", "login_seq"], "left_anti").select(
        "session_id", "username", "created_at", "expired_at")


def patch_profiles(events: DataFrame, profile: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(profiles, outcomes)`` after profile updates: trimmed values, NULL leaves a field alone."""
    updates = _commands(events, "profile_update")
    rejected = F.col("full_name").isNull() & F.col("email").isNull() & F.col("phone_number").isNull()
    outcomes = updates.select("seq", F.when(rejected, F.lit("rejected"))
                              .otherwise(F.lit("updated")).alias("status"))
    applied = updates.filter(~rejected)
    latest = applied.groupBy("user_id").agg(*[
        F.max_by(strip_unicode(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_{c}")
        for c in PROFILE_FIELDS])
    merged = profile.join(latest, "user_id", "left")
    out = merged.select(
        "user_id", "username",
        *[F.coalesce(F.col(f"_{c}"), F.col(c)).alias(c) for c in PROFILE_FIELDS],
        "photo_path", "created_at")
    return out, outcomes
