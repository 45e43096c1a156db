"""CRM account records: export, postal address lookup and mail payloads."""

from __future__ import annotations

import base64
from collections.abc import Callable
from email.header import Header

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import records
from tidewater.session import work_path
from tidewater.sources.csv import read_csv, write_csv
from tidewater.sources.inserts import BATCH_SIZE, insert_records
from tidewater.sources.tables import read_table, table_path

_S = T.StringType()
ACCOUNT = T.StructType([
    T.StructField("attributes", T.StructType([T.StructField("type", _S), T.StructField("url", _S)])),
    T.StructField("Id", _S), T.StructField("Name", _S), T.StructField("Phone", _S),
    T.StructField("BillingPostalCode", _S), T.StructField("BillingState", _S),
    T.StructField("Email", _S),
])
EXPORT_SCHEMA = T.StructType([T.StructField("record_id", T.LongType())] + [
    T.StructField(c, _S) for c in ["account_id", "name", "phone", "attributes_type", "attributes_url"]])
NO_ADDRESS = "住所の取得に失敗"  # "could not get the address"


def parsed_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records with ``acc`` (parsed payload) and ``problem`` (NULL if usable)."""
    recs = read_table(spark, base, "account_records").dropDuplicates(["record_id"])
    return (recs.withColumn("acc", records.parse_object(F.col("payload"), ACCOUNT))
            .withColumn("problem", records.json_problem(F.col("payload"), F.col("acc"))))


def usable_accounts(spark: SparkSession, base: str) -> DataFrame:
    return parsed_accounts(spark, base).filter(F.col("problem").isNull())


def account_columns(accounts: DataFrame) -> DataFrame:
    """Id, Name, Phone and the attributes found by key name, whatever their order."""
    return accounts.select("record_id", F.col("acc.Id").alias("account_id"),
                           F.col("acc.Name").alias("name"), F.col("acc.Phone").alias("phone"),
                           F.col("acc.attributes.type").alias("attributes_type"),
                           F.col("acc.attributes.url").alias("attributes_url"))


def crm_account_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Quarantine malformed payloads, export the accounts as CSV (replacing the
    previous export) and return the exported rows read back."""
    out = out or work_path(spark, "crm_account_export", table_path(base, "account_records"))
    from pyspark import StorageLevel
    parsed = parsed_accounts(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.filter(F.col("problem").isNotNull()).select("record_id", "fetched_at", "payload",
                                                           F.col("problem").alias("reason")) \
            .write.mode("overwrite").parquet(f"{out}/quarantine")
        write_csv(account_columns(parsed.filter(F.col("problem").isNull())), f"{out}/accounts_csv")
    finally:
        parsed.unpersist()
    return read_csv(spark, f"{out}/accounts_csv", EXPORT_SCHEMA)


def account_bulk_insert(spark: SparkSession, base: str, make_writer: Callable, out: str | None = None,
                        batch_size: int = BATCH_SIZE) -> DataFrame:
    """Insert all usable accounts into an external system; one row per account with its outcome."""
    out = out or work_path(spark, "account_bulk_insert", table_path(base, "account_records"))
    accounts = usable_accounts(spark, base).select("record_id", F.col("acc.Name").alias("name"),
                                                   F.col("acc.BillingState").alias("billing_state"))
    return insert_records(accounts, "record_id", make_writer, f"{out}/outcomes", batch_size)


def normalized_zipcode(code):
    """Seven digits after removing '-' and spaces, else NULL (leading zeros kept)."""
    digits = F.regexp_replace(code, r"[- ]", "")
    return F.when(digits.rlike(r"^[0-9]{7}$"), digits)


def postal_address_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each account's billing postal code resolved to one joined directory address.

    The directory is first reduced to one row per code (the smallest address
    parts), a partial aggregation, and then left-joined on the code.
    """
    accounts = usable_accounts(spark, base).select(
        "record_id", normalized_zipcode(F.col("acc.BillingPostalCode")).alias("zipcode"))
    directory = read_table(spark, base, "postal_directory").groupBy("zipcode").agg(
        F.min(F.struct("address1", "address2", "address3")).alias("a"))
    joined = accounts.join(directory, "zipcode", "left")
    address = F.concat(F.coalesce(F.col("a.address1"), F.lit("")), F.coalesce(F.col("a.address2"), F.lit("")),
                       F.coalesce(F.col("a.address3"), F.lit("")))
    found = F.col("a").isNotNull()
    return joined.select("record_id", "zipcode", F.when(found, address).otherwise(F.lit(NO_ADDRESS)).alias("address"),
                         found.alias("found"))


def _b64(text) -> F.Column:
    """Standard base64 of the UTF-8 bytes, without line breaks."""
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), r"[\r\n]", "")


def mail_payload(to, sender: str, subject: str, message_text: str) -> F.Column:
    """URL-safe base64 of a plain-text MIME message (body base64, UTF-8; subject as
    RFC 2047 encoded words).  Long subjects and bodies are folded into short lines."""
    coded_subject = Header(subject, "utf-8", header_name="Subject").encode(linesep="\r\n")
    body = base64.encodebytes(message_text.encode("utf-8")).decode("ascii").replace("\n", "\r\n")
    message = F.concat(
        F.lit('Content-Type: text/plain; charset="utf-8"\r\nMIME-Version: 1.0\r\n'
              'Content-Transfer-Encoding: base64\r\nTo: '), to,
        F.lit(f"\r\nFrom: {sender}\r\nSubject: {coded_subject}\r\n\r\n{body}"))
    return F.translate(_b64(message), "+/", "-_")


def mail_payload_batch(spark: SparkSession, base: str, sender: str = "notice@example.com",
                       subject: str = "ご案内", message_text: str = "いつもご利用ありがとうございます。\nThank you.") -> DataFrame:
    """A sendable payload for every account with a non-empty e-mail address."""
    accounts = usable_accounts(spark, base).filter(F.length(F.col("acc.Email")) > 0)
    return accounts.select("record_id", F.col("acc.Email").alias("to_address"),
                           mail_payload(F.col("acc.Email"), sender, subject, message_text).alias("raw"))


# ---- reference SQL (DuckDB) ---------------------------------------------

_USABLE = """
r AS (SELECT record_id, min(payload) AS payload FROM account_records GROUP BY record_id),
u AS (SELECT * FROM r WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT')"""

CRM_ACCOUNT_EXPORT_SQL = f"""WITH {_USABLE}
SELECT record_id, json_extract_string(payload, '$.Id') AS account_id, json_extract_string(payload, '$.Name') AS name,
       json_extract_string(payload, '$.Phone') AS phone,
       json_extract_string(payload, '$.attributes.type') AS attributes_type,
       json_extract_string(payload, '$.attributes.url') AS attributes_url
FROM u"""

POSTAL_ADDRESS_LOOKUP_SQL = f"""WITH {_USABLE},
z AS (SELECT record_id, regexp_replace(json_extract_string(payload, '$.BillingPostalCode'), '[- ]', '', 'g') AS d FROM u),
a AS (SELECT record_id, CASE WHEN regexp_full_match(d, '[0-9]{{7}}') THEN d END AS zipcode FROM z),
dir AS (SELECT zipcode, address1 || address2 || address3 AS address FROM (
          SELECT *, row_number() OVER (PARTITION BY zipcode ORDER BY address1, address2, address3) AS rn
          FROM postal_directory) WHERE rn = 1)
SELECT a.record_id, a.zipcode, coalesce(dir.address, '{NO_ADDRESS}') AS address, dir.address IS NOT NULL AS found
FROM a LEFT JOIN dir ON a.zipcode = dir.zipcode"""
