"""Continuous forms of the probe-monitor and MAC-ledger jobs."""
