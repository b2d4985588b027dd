"""End-to-end jobs: loads, reports, request handling and the named query runners."""
