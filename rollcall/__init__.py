"""Batch and streaming completion joins for Spark.

A *manifest* lists the cameras that a cube requires at a timestamp. An *arrival* records that a
camera delivered its *tile* for a timestamp. This library joins the two to find the manifests whose
tiles have all arrived, and reports the incomplete ones along with their missing tiles.
"""
