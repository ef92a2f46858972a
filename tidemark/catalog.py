"""Every named job of the library, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import apps, changelog, corpus, enrichment, ordered, spatial, submit, traffic, warehouse

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Change log and monitoring
    "cdc_envelopes": changelog.cdc_envelopes,
    "cdc_rejects": changelog.cdc_rejects,
    "change_rows": changelog.change_rows,
    "cdc_event_day_bucket": changelog.cdc_event_day_bucket,
    "ddl_change_log": changelog.ddl_change_log,
    "cdc_changed_columns": changelog.cdc_changed_columns,
    "order_status_transitions": changelog.order_status_transitions,
    "source_schema_inventory": changelog.source_schema_inventory,
    "table_change_counts_hourly": changelog.table_change_counts_hourly,
    "most_changed_rows": changelog.most_changed_rows,
    "redelivery_audit": changelog.redelivery_audit,
    "capture_lag_quantiles": changelog.capture_lag_quantiles,
    "topic_mirror": changelog.topic_mirror,
    # Routing and archive
    "rules_distinct": changelog.rules_distinct,
    "rule_routing_stats": changelog.rule_routing_stats,
    "binlog_archive": changelog.binlog_archive,
    "archive_lines_quoted": changelog.archive_lines_quoted,
    "archive_partition_sizes": changelog.archive_partition_sizes,
    "rule_snapshot_diff": changelog.rule_snapshot_diff,
    # Replicas
    "binlog_replica_cells": changelog.binlog_replica_cells,
    "replica_latest_cells": changelog.replica_latest_cells,
    "replica_latest_rows": changelog.replica_latest_rows,
    "replica_with_deletes": changelog.replica_with_deletes,
    "cdc_merge_latest": changelog.cdc_merge_latest,
    "replica_as_of": changelog.replica_as_of,
    "user_history_versions": changelog.user_history_versions,
    # Traffic
    "hourly_traffic": traffic.hourly_traffic,
    "hourly_pv": traffic.hourly_pv,
    "hourly_uv_approx": traffic.hourly_uv_approx,
    "heavy_users_approx": traffic.heavy_users_approx,
    "behavior_rejects": traffic.behavior_rejects,
    "sql_script_submit": submit.sql_script_submit,
    # Enrichment
    "order_enrichment": enrichment.order_enrichment,
    "order_enrichment_all_rows": enrichment.order_enrichment_all_rows,
    "changes_to_topic": enrichment.changes_to_topic,
    "dimension_key_conflicts": enrichment.dimension_key_conflicts,
    "dimension_miss_report": enrichment.dimension_miss_report,
    # Warehouse
    "warehouse_load": warehouse.warehouse_load,
    "warehouse_rejects": warehouse.warehouse_rejects,
    "coerce_keep_nulls": warehouse.coerce_keep_nulls,
    "versioned_users_final": warehouse.versioned_users_final,
    # Application events
    "nested_event_table": apps.nested_event_table,
    "app_event_hourly_counts": apps.app_event_hourly_counts,
    "json_array_records": apps.json_array_records,
    # Ordered replica
    "ordered_replica_panes": ordered.ordered_replica_panes,
    "ordered_replica_late_rows": ordered.ordered_replica_late_rows,
    "late_arrival_classes": ordered.late_arrival_classes,
    "window_summary": ordered.window_summary,
    "ordered_replica_latest_cells": ordered.ordered_replica_latest_cells,
    # Script corpus
    "corpus_charsets": corpus.corpus_charsets,
    "corpus_charset_repair": corpus.corpus_charset_repair,
    "corpus_batch_rewrite": corpus.corpus_batch_rewrite,
    "corpus_placeholders": corpus.corpus_placeholders,
    "placeholder_fill": corpus.placeholder_fill,
    # Spatial
    "geometry_table": spatial.geometry_table,
    "positions_in_box": spatial.positions_in_box,
    "zone_contains_positions": spatial.zone_contains_positions,
    "zone_intersects_routes": spatial.zone_intersects_routes,
    "zone_overlaps_zones": spatial.zone_overlaps_zones,
    "zone_overlap_clusters": spatial.zone_overlap_clusters,
    "zone_occupancy_hourly": spatial.zone_occupancy_hourly,
    "latest_vehicle_positions": spatial.latest_vehicle_positions,
}
