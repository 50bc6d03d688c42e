"""Declared schemas of the operational tables and a reader that applies them.

Declaring the schema avoids an inference pass and makes drift fail loudly at the scan instead of
deep inside a job.  The parquet reader still prunes columns and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AUDIT_RECORD = (
    "STRUCT<additionalEventData: STRING, apiVersion: STRING, awsRegion: STRING, errorCode: STRING, "
    "errorMessage: STRING, eventID: STRING, eventName: STRING, eventSource: STRING, eventTime: STRING, "
    "eventType: STRING, eventVersion: STRING, readOnly: BOOLEAN, recipientAccountId: STRING, "
    "requestID: STRING, requestParameters: MAP<STRING, STRING>, "
    "resources: ARRAY<STRUCT<ARN: STRING, accountId: STRING, type: STRING>>, "
    "responseElements: MAP<STRING, STRING>, sharedEventID: STRING, sourceIPAddress: STRING, "
    "serviceEventDetails: MAP<STRING, STRING>, userAgent: STRING, "
    "userIdentity: STRUCT<accessKeyId: STRING, accountId: STRING, arn: STRING, invokedBy: STRING, "
    "principalId: STRING, sessionContext: STRUCT<attributes: STRUCT<creationDate: STRING, "
    "mfaAuthenticated: STRING>, sessionIssuer: STRUCT<accountId: STRING, arn: STRING, "
    "principalId: STRING, type: STRING, userName: STRING>>, type: STRING, userName: STRING, "
    "webIdFederationData: STRUCT<federatedProvider: STRING, attributes: MAP<STRING, STRING>>>, "
    "vpcEndpointId: STRING>"
)

SCHEMAS: dict[str, str] = {
    "cluster_events": (
        "cluster_id STRING, timestamp BIGINT, type STRING, details MAP<STRING, STRING>, host STRING, "
        "load_dt TIMESTAMP"
    ),
    "cluster_snapshots": (
        "cluster_id STRING, cluster_name STRING, driver_node_type_id STRING, node_type_id STRING, "
        "num_workers BIGINT, autoscale MAP<STRING, BIGINT>, spark_version STRING, state STRING, "
        "creator_user_name STRING, custom_tags MAP<STRING, STRING>, "
        "executors ARRAY<MAP<STRING, STRING>>, host STRING, load_dt TIMESTAMP"
    ),
    "trail_files": (
        f"path STRING, modification_time TIMESTAMP, length BIGINT, Records ARRAY<{AUDIT_RECORD}>"
    ),
    "app_users": (
        "user_id BIGINT, username STRING, display_name STRING, organization_name STRING, user_type INT, "
        "account_id BIGINT, street STRING, city STRING, state STRING, zip STRING, email STRING, "
        "office_phone STRING, office_fax STRING, referral_source STRING, referral_type STRING, "
        "software_vendor STRING, user_agent STRING, deleted BOOLEAN, created_on TIMESTAMP, "
        "deleted_on TIMESTAMP"
    ),
    "user_updates": (
        "update_id BIGINT, user_id BIGINT, changed_at TIMESTAMP, op STRING, display_name STRING, "
        "organization_name STRING, user_type INT, state STRING, zip STRING, email STRING, "
        "office_phone STRING, deleted BOOLEAN"
    ),
    "user_identifiers": (
        "link_id BIGINT, user_id BIGINT, identifier_type STRING, identifier STRING, verified BOOLEAN, "
        "linked_at TIMESTAMP"
    ),
    "user_requests": (
        "request_id BIGINT, creator_user_id BIGINT, created_at TIMESTAMP, revenue_source STRING, "
        "is_real BOOLEAN, api_client STRING, drug_name STRING, status STRING"
    ),
    "request_status_changes": "change_id BIGINT, request_id BIGINT, changed_at TIMESTAMP, status STRING",
    "refresh_runs": "run_id BIGINT, start_time TIMESTAMP, end_time TIMESTAMP, max_request_id BIGINT",
    "staff_reports": "report_id BIGINT, fetched_at TIMESTAMP, status_code INT, body STRING",
    "page_referrals": (
        "curr_title STRING, prev_title STRING, n STRING, type STRING, prev_id BIGINT, curr_id BIGINT"
    ),
    "sql_scripts": "path STRING, content STRING, length BIGINT, modification_time TIMESTAMP",
    "conversion_results": (
        "file_path STRING, statement_type STRING, strategy STRING, error_class STRING, plan STRING, "
        "insert_dt TIMESTAMP"
    ),
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE, "
        "l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING, "
        "l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"
    ),
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "region": "r_regionkey INT, r_name STRING",
}

#: Tables of the operational domains, in the order a load check lists them.
OPERATIONAL_TABLES = (
    "cluster_events",
    "cluster_snapshots",
    "trail_files",
    "app_users",
    "user_updates",
    "user_identifiers",
    "user_requests",
    "refresh_runs",
    "staff_reports",
    "page_referrals",
    "sql_scripts",
    "conversion_results",
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` below ``base`` (one parquet file or folder per table)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, declared: bool = True) -> DataFrame:
    """Scan table ``name`` below ``base``, applying its declared schema when one is known."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_path(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Scan parquet at ``path``, with the declared schema of ``name`` if given."""
    reader = spark.read
    if name is not None:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)
