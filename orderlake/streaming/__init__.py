"""Streaming jobs. Each returns its running query and resumes from its checkpoint on restart.

By default a job processes all available data and then stops. If ``every`` is set to a trigger
interval such as ``"1 minute"``, it runs micro-batches until stopped. ``source_options`` are passed
to the Spark source, for example ``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``.
"""
