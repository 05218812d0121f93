from __future__ import annotations

from datetime import date, timedelta

from panelwright.operators import revisions
from panelwright.schema import REVISIONS_SCHEMA
from tests.support import START_TIME, panel, make_revision, rows, make_series, table


def test_history_merges_unchanged_values_and_starts_new_version_after_withdrawal(spark):
    published = [(1, 5), (2, 5), (3, 99), (3, 6), (4, None), (5, 6)]
    revisions_df = table(
        spark,
        [
            make_revision(n, day, 2020, value)
            for n, (day, value) in enumerate(published)
        ],
        REVISIONS_SCHEMA,
    )
    timestamps = [START_TIME + timedelta(days=offset) for offset in range(6)]
    assert rows(
        revisions.build_history(revisions_df),
        "version_no",
        "revision_id",
        "obs_value",
        "valid_from",
        "valid_to",
    ) == [
        (1, 0, 5, timestamps[1], timestamps[3]),
        (2, 3, 6, timestamps[3], timestamps[4]),
        (3, 5, 6, timestamps[5], None),
    ]


def test_vintage_includes_only_revisions_received_before_as_of_date(spark):
    revisions_df = table(
        spark,
        [make_revision(1, 0, 2020, 7, delay_days=31), make_revision(2, 0, 2021, None)],
        REVISIONS_SCHEMA,
    )
    vintages_df = revisions.build_vintages(
        panel(spark, make_series({2020: 1, 2021: 2})),
        revisions_df,
        [date(2025, 2, 1), date(2025, 2, 2)],
    )
    assert rows(vintages_df, "as_of", "time_period", "obs_value", "revision_id") == [
        (date(2025, 2, 1), 2020, 1, None),
        (date(2025, 2, 2), 2020, 7, 1),
    ]
