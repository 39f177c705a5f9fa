"""Entry points for jobs that modify a store.

Each job takes its folders and run date as arguments. Related tables are committed atomically, so an
interrupted job is safe to retry. Jobs are idempotent: rerunning a completed job changes no values.
"""
