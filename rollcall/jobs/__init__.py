"""End-to-end jobs that read feeds, apply the operators, and publish tables to an output folder.

A batch job publishes all its tables atomically as ``version=N``; a rerun supersedes them with the
next version. A streaming job appends to its tables and resumes from its checkpoint on restart.
"""
