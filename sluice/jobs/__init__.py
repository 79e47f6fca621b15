"""Runnable jobs: the billing and finance refreshes."""
