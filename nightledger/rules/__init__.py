"""Fraud rules, each with a nightly and a point-in-time variant."""
