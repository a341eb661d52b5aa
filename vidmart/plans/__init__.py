"""Multi-step jobs that read and write tables: fetch, warehouse reload, marts,
clean-day refresh, full refresh and replay of landed runs."""
