"""Run a job and write its result (and rejected rows, where it has them).

    python -m eventlens.plans.run JOB DATA_DIR OUT_DIR [--master local[8]]

``OUT_DIR`` must not exist yet; the result goes to ``OUT_DIR/result`` and
rejected rows to ``OUT_DIR/rejects``. Formats follow what downstream stages
read: Parquet for tables, headerless CSV for the per-account activity export,
text lines for feature messages, and a saved model folder for the attack
classifier.
"""

from __future__ import annotations

import argparse

from eventlens.plans import activity, drift, feed, intrusion, timeline, training, users
from eventlens.session import build_session
from eventlens.sources.files import write_table


def _parquet(job, rejects=None):
    def run(spark, data_dir, out):
        write_table(job(spark, data_dir), f"{out}/result")
        if rejects is not None:
            write_table(rejects(spark, data_dir), f"{out}/rejects")
    return run


def _user_activity(spark, data_dir, out):
    users.write_user_activity(users.user_activity(spark, data_dir), f"{out}/result")


def _messages(spark, data_dir, out):
    feed.write_messages(feed.publish_feature_messages(spark, data_dir), "text", f"{out}/result")


def _classifier(spark, data_dir, out):
    report = training.train_attack_classifier(spark, data_dir, model_path=f"{out}/model")
    write_table(report, f"{out}/result")


def _alerts(spark, data_dir, out):
    write_table(feed.batch_alerts(spark, data_dir), f"{out}/result")
    write_table(feed.feed_rejects(spark, data_dir), f"{out}/rejects")


JOBS = {
    "host_activity": _parquet(activity.host_activity, activity.host_activity_rejects),
    "host_features": _parquet(activity.host_features, activity.host_activity_rejects),
    "host_features_exact": _parquet(activity.host_features_exact, activity.host_activity_rejects),
    "evtx_features": _parquet(activity.evtx_features, activity.evtx_feature_rejects),
    "model_table": _parquet(activity.model_table, activity.host_activity_rejects),
    "all_host_activity": _parquet(activity.all_host_activity, activity.all_host_rejects),
    "all_host_features": _parquet(activity.all_host_features, activity.all_host_rejects),
    "playbook_activity": _parquet(activity.playbook_activity, activity.playbook_rejects),
    "user_activity": _user_activity,
    "user_features": _parquet(users.user_features),
    "user_features_carried": _parquet(intrusion.user_features_carried),
    "pass_the_hash_chains": _parquet(intrusion.pass_the_hash_chains),
    "incident_scope": _parquet(intrusion.incident_scope, feed.feed_rejects),
    "novelty_drift": _parquet(drift.novelty_drift, drift.drift_rejects),
    "apt_process_events": _parquet(timeline.apt_process_events, timeline.apt_process_rejects),
    # Written in time order: each output file holds a contiguous time range.
    "process_event_merge": _parquet(timeline.process_event_merge),
    "publish_feature_messages": _messages,
    "batch_alerts": _alerts,
    "train_attack_classifier": _classifier,
}


def main(argv=None):
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    JOBS[args.job](spark, args.data_dir, args.out_dir.rstrip("/"))


if __name__ == "__main__":
    main()
