"""Declared schemas of the fleet tables and the table reader.

Tables are Parquet folders or files named ``<table>.parquet`` under a base
path.  Reading with the declared schema keeps every job independent of schema
inference, and Catalyst still prunes columns and pushes filters to the scan.
"""

from __future__ import annotations

import json
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the fleet tables (Spark DDL).
SCHEMAS = {
    "releases": "id BIGINT,name STRING,version STRING,operating_system STRING,state STRING,"
                "can_update_from_versions ARRAY<STRING>,description STRING,is_deployable BOOLEAN,"
                "roles_metadata STRING,volumes_metadata STRING",
    "clusters": "id BIGINT,name STRING,mode STRING,status STRING,net_provider STRING,release_id BIGINT,"
                "pending_release_id BIGINT,cluster_type INT,is_customized BOOLEAN,platform_version STRING,"
                "editable STRING,system_attrs STRING,replaced_deployment_info STRING,"
                "replaced_provisioning_info STRING,"
                "plugins ARRAY<STRUCT<name: STRING, version: STRING, package_version: STRING, "
                "releases: ARRAY<STRUCT<os: STRING, version: STRING, mode: ARRAY<STRING>>>>>,"
                "deployment_tasks ARRAY<STRUCT<id: STRING, type: STRING, stage: STRING, role: ARRAY<STRING>, "
                "requires: ARRAY<STRING>, required_for: ARRAY<STRING>, groups: ARRAY<STRING>, tasks: ARRAY<STRING>>>",
    "nodes": "id BIGINT,cluster_id BIGINT,group_id BIGINT,name STRING,status STRING,mac STRING,ip STRING,"
             "power_ip STRING,fqdn STRING,progress INT,online BOOLEAN,pending_addition BOOLEAN,"
             "pending_deletion BOOLEAN,error_type STRING,error_msg STRING,timestamp TIMESTAMP_NTZ,node_type INT,"
             "agent_checksum STRING,roles ARRAY<STRING>,pending_roles ARRAY<STRING>,primary_roles ARRAY<STRING>,"
             "meta STRUCT<cpu: STRUCT<total: INT, real: INT, spec: ARRAY<STRUCT<frequency: INT, model: STRING>>>, "
             "memory: STRUCT<total: BIGINT>, disks: ARRAY<STRUCT<name: STRING, model: STRING, size: BIGINT, "
             "disk: STRING, extra: ARRAY<STRING>, removable: STRING>>, interfaces: ARRAY<STRUCT<name: STRING, "
             "mac: STRING, state: STRING, ip: STRING, netmask: STRING, max_speed: INT, current_speed: INT>>, "
             "system: STRUCT<manufacturer: STRING, product: STRING, serial: STRING, fqdn: STRING, version: STRING>>,"
             "interfaces ARRAY<STRUCT<id: BIGINT, name: STRING, mac: STRING, type: STRING, bond_mode: STRING, "
             "parent_id: BIGINT, max_speed: INT, current_speed: INT, ip_addr: STRING, netmask: STRING, "
             "state: STRING, assigned_networks: ARRAY<BIGINT>>>",
    "networks": "id BIGINT,name STRING,group_id BIGINT,cluster_id BIGINT,vlan_start INT,cidr STRING,"
                "gateway STRING,meta STRING,ip_ranges ARRAY<STRUCT<first: STRING, last: STRING>>",
    "ip_addrs": "id BIGINT,network BIGINT,node BIGINT,ip_addr STRING,vip_type STRING",
    "tasks": "id BIGINT,uuid STRING,cluster_id BIGINT,parent_id BIGINT,name STRING,status STRING,progress INT,"
             "weight DOUBLE,message STRING,timestamp TIMESTAMP_NTZ,cache STRING,result STRING",
    "notifications": "id BIGINT,cluster_id BIGINT,node_id BIGINT,task_id BIGINT,topic STRING,message STRING,"
                     "status STRING,datetime TIMESTAMP_NTZ",
    "action_logs": "id BIGINT,actor_id STRING,action_group STRING,action_name STRING,action_type STRING,"
                   "start_timestamp TIMESTAMP_NTZ,end_timestamp TIMESTAMP_NTZ,is_sent BOOLEAN,"
                   "additional_info STRING,cluster_id BIGINT,task_uuid STRING",
    "api_requests": "req_id BIGINT,ts TIMESTAMP_NTZ,method STRING,path STRING,query STRING,remote_addr STRING,"
                    "auth_token STRING,status_code INT,body STRING",
    "rpc_messages": "seq BIGINT,ts TIMESTAMP_NTZ,method STRING,task_uuid STRING,status STRING,progress INT,"
                    "error STRING,nodes ARRAY<STRUCT<uid: STRING, status: STRING, progress: INT, online: BOOLEAN, "
                    "error_type: STRING, error_msg: STRING, networks: ARRAY<STRUCT<iface: STRING, "
                    "vlans: ARRAY<INT>>>, dhcp: ARRAY<STRUCT<mac: STRING, server_id: STRING, yiaddr: STRING, "
                    "iface: STRING>>, peers: ARRAY<STRING>>>",
    "log_lines": "host STRING,path STRING,offset BIGINT,line STRING",
    "asset_rows": "batch_id BIGINT,row_no INT,name STRING,ip STRING,mp_ip STRING,mp_username STRING,"
                  "mp_passwd STRING,cabinet STRING,gene_room STRING,power_status STRING,mac STRING,use_type STRING",
    "release_files": "path STRING,content STRING",
    "cluster_changes": "id BIGINT,cluster_id BIGINT,name STRING,node_id BIGINT",
    "disk_layouts": "node_id BIGINT,disks ARRAY<STRUCT<id: STRING, size: BIGINT, "
                    "volumes: ARRAY<STRUCT<name: STRING, size: BIGINT>>>>",
    "role_limit_overrides": "id BIGINT,release_id BIGINT,role STRING,condition STRING,min STRING,max STRING,"
                            "recommended STRING,message STRING",
}

#: Tables that snapshots hold.  The others are copies of what other systems and users provide.
FLEET_TABLES = tuple(name for name in SCHEMAS if name not in (
    "release_files", "cluster_changes", "disk_layouts", "role_limit_overrides"))


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def versions_path(base: str) -> str:
    return f"{base.rstrip('/')}/VERSIONS.json"


def current_versions(spark: SparkSession, base: str) -> dict[str, str]:
    """Folders of the tables under ``base`` that were replaced by new versions."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(versions_path(base))
    if not path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path):
        return {}
    return json.loads("\n".join(r.value for r in spark.read.text(versions_path(base)).collect()))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan the current version of one fleet table with its declared schema."""
    return Fleet(spark, base).table(name)


class Fleet:
    """Lazy accessor for the fleet tables under one base folder.

    All tables are those that were current when the first one was read, so a job never mixes
    the tables from before and after a switch.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    @cached_property
    def versions(self) -> dict[str, str]:
        return current_versions(self.spark, self.base)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.versions.get(name, table_path(self.base, name)))
