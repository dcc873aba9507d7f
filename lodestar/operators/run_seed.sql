-- Seed per run: first 8 hex digits of SHA-256 of the key, modulo 100000.
SELECT run_id, idempotency_key, (('0x' || substr(sha256(idempotency_key), 1, 8))::UBIGINT % 100000)::BIGINT AS seed FROM run_log
