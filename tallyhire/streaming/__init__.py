"""Incremental maintenance of warehouse tables from the status log read as a stream
or in batches: idempotent per batch, restartable from checkpoints."""
