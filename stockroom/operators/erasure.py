"""Erasing the personal data of accounts while the orders they placed stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.common import ci_ai

ERASED_NAME = "Erased"


def erased_email(account_id: Column) -> Column:
    return F.concat(F.lit("erased-"), account_id.cast("string"))


def _address(email: Column) -> Column:
    """An e-mail address as compared: case, accents and outer spaces don't count."""
    return ci_ai(F.trim(email))


def account_addresses(users: DataFrame, ids: DataFrame) -> DataFrame:
    """``Account_ID`` and ``Address`` of the accounts in ``ids``. Accounts that were
    erased before have no address left, so erasing them again changes nothing."""
    old = ~(F.col("Name").eqNullSafe(ERASED_NAME) & F.col("Email").eqNullSafe(erased_email(F.col("ID"))))
    return users.join(ids.select("ID").distinct(), "ID", "left_semi").where(old & F.col("Email").isNotNull()).select(
        F.col("ID").alias("Account_ID"), _address(F.col("Email")).alias("Address")
    ).distinct()


def erase_users(users: DataFrame, ids: DataFrame) -> DataFrame:
    """``users`` with name and e-mail of the accounts in ``ids`` replaced."""
    gone = ids.select(F.col("ID").alias("_gone")).distinct()
    new = {"Name": F.lit(ERASED_NAME), "Email": erased_email(F.col("ID"))}
    return users.join(gone, F.col("ID") == F.col("_gone"), "left").select(
        *(F.when(F.col("_gone").isNotNull(), new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in users.columns)
    )


def erase_logins(log: DataFrame, addresses: DataFrame) -> DataFrame:
    """``log`` without the e-mail where it is one of ``addresses``; all rows stay."""
    gone = addresses.select("Address").distinct()
    email = F.when(F.col("Address").isNull(), F.col("Email")).alias("Email")
    return log.join(gone, _address(log.Email) == gone.Address, "left").select(*(email if c == "Email" else F.col(c) for c in log.columns))


def logins_by_account(log: DataFrame, addresses: DataFrame) -> DataFrame:
    """``Account_ID`` and ``Login_Rows``, the rows of ``log`` that name the account.
    Logins are counted per e-mail as written before they meet the accounts."""
    counts = log.where("Email is not null").groupBy("Email").agg(F.count(F.lit(1)).alias("n"))
    return addresses.join(counts, addresses.Address == _address(counts.Email)).groupBy("Account_ID").agg(F.sum("n").alias("Login_Rows"))


ERASE_VIEWERS_SQL = """
SELECT u.ID, 'erased-' || u.ID AS Email,
       (SELECT COUNT(*) FROM purchase_order o WHERE o.User_ID = u.ID) AS Orders,
       (SELECT COUNT(*) FROM access_log l WHERE lower(strip_accents(trim(l.Email))) = lower(strip_accents(trim(u.Email)))) AS Login_Rows
FROM app_user u WHERE u.Role = 'Viewer'
"""
