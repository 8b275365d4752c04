"""Every job that has reference SQL returns exactly what the SQL returns,
on the smallest scale and on the table copy with nulls, repeats and
repeated keys."""

import os

import pytest

from eventlens.plans import activity, feed, intrusion, modeling, profiling, timeline, users
from helpers import assert_same_rows
from helpers import sf_dir

CASES = [
    (activity.host_activity, activity.HOST_ACTIVITY_SQL),
    (activity.host_features, activity.HOST_FEATURES_SQL),
    (activity.evtx_features, activity.EVTX_FEATURES_SQL),
    (activity.model_table, activity.MODEL_TABLE_SQL),
    (activity.host_features_exact, activity.HOST_FEATURES_EXACT_SQL),
    (activity.stale_feature_rows, activity.STALE_FEATURE_ROWS_SQL),
    (activity.all_host_activity, activity.ALL_HOST_ACTIVITY_SQL),
    (activity.all_host_features, activity.ALL_HOST_FEATURES_SQL),
    (activity.playbook_activity, activity.PLAYBOOK_ACTIVITY_SQL),
    (activity.benign_canonical_events, activity.BENIGN_CANONICAL_EVENTS_SQL),
    (activity.evtx_canonical_events, activity.EVTX_CANONICAL_EVENTS_SQL),
    (activity.lab_host_remap, activity.LAB_HOST_REMAP_SQL),
    (intrusion.pass_the_hash_chains, intrusion.PASS_THE_HASH_CHAINS_SQL),
    (intrusion.user_features_carried, intrusion.USER_FEATURES_CARRIED_SQL),
    (intrusion.incident_scope, intrusion.INCIDENT_SCOPE_SQL),
    (users.user_activity, users.USER_ACTIVITY_SQL),
    (users.user_features, users.USER_FEATURES_SQL),
    (timeline.record_seconds_of_day, timeline.SECONDS_OF_DAY_SQL),
    (timeline.shift_capture_time, timeline.SHIFT_CAPTURE_TIME_SQL),
    (timeline.apt_process_events, timeline.APT_PROCESS_EVENTS_SQL),
    (timeline.process_event_merge, timeline.PROCESS_EVENT_MERGE_SQL),
    (profiling.account_event_drilldown, profiling.ACCOUNT_EVENT_DRILLDOWN_SQL),
    (profiling.event_id_frequencies, profiling.EVENT_ID_FREQUENCIES_SQL),
    (profiling.source_event_frequencies, profiling.SOURCE_EVENT_FREQUENCIES_SQL),
    (profiling.watched_event_coverage, profiling.WATCHED_EVENT_COVERAGE_SQL),
    (profiling.capture_shape, profiling.CAPTURE_SHAPE_SQL),
    (profiling.capture_null_profile, profiling.CAPTURE_NULL_PROFILE_SQL),
    (profiling.distinct_field_values, profiling.DISTINCT_FIELD_VALUES_SQL),
    (profiling.top_hosts, profiling.TOP_HOSTS_SQL),
    (profiling.earliest_events, profiling.EARLIEST_EVENTS_SQL),
    (feed.decode_feature_messages, feed.DECODE_FEATURE_MESSAGES_SQL),
    (feed.batch_alerts, feed.BATCH_ALERTS_SQL),
    (feed.alert_source_events, feed.ALERT_SOURCE_EVENTS_SQL),
    (feed.publish_feature_messages, feed.PUBLISH_FEATURE_MESSAGES_SQL),
    (modeling.min_max_scaled_features, modeling.MIN_MAX_SCALED_FEATURES_SQL),
    (modeling.standardize_features, modeling.STANDARDIZE_FEATURES_SQL),
    (modeling.train_test_split, modeling.TRAIN_TEST_SPLIT_SQL),
    (modeling.stratified_split_job, modeling.STRATIFIED_SPLIT_SQL),
    (modeling.confusion_matrix, modeling.CONFUSION_MATRIX_SQL),
    (modeling.binary_metrics, modeling.BINARY_METRICS_SQL),
    (modeling.class_report, modeling.CLASS_REPORT_SQL),
    (modeling.knn_predict, modeling.KNN_PREDICT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    folder = sf_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(job(spark, folder), sql, folder)
