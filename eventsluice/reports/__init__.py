"""Read-only reports on traffic, rejects and schemas.

Each report partially aggregates messages before any shuffle and runs window functions only over the
aggregates, so a hot schema, producer or key never skews a single task.
"""
