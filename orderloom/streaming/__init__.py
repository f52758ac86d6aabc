"""Real-time metrics from the shop, contact and order feeds, built on Structured Streaming.

Each stream has two entry points. `start_*` attaches it to any streaming DataFrame and returns the
running query. The job function replays a stored table through the same stream to backfill its
tables, and returns their final content. A rerun with the same `out` adds the newer rows.

A feed must deliver its rows in `received_at` order. Delivery may be at-least-once.
"""
