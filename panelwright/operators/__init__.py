"""Analyses implemented as DataFrame transformations.

There are two common inputs. *Observations* are raw ingested records: the period is a string, and keys
may be null or duplicated. A *panel* is the deduplicated output of ``panel.latest_values``: one finite
``obs_value`` per ``ref_area``, ``indicator_id`` and numeric ``time_period``.

A panel series has at most one row per four-digit year, so a window partitioned by series is always safe.
Any other group can be arbitrarily large, and is ordered through ``groups.Groups``. Operators that use it
first estimate group sizes from their input; those with a ``sized_by`` argument use that table instead,
usually the panel's source observations, which are cheaper to scan than the panel is to compute.
"""
