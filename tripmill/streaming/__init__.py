"""Structured Streaming jobs that keep stored tables up to date.

Trips can arrive weeks late, and some meter clocks are years ahead. A watermark would drop late trips
and be advanced too far by future timestamps, so no job uses one, and no result depends on arrival order.
"""
