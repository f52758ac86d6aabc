SELECT attempt_id, account_id, rep_id, channel, started_at, max(recorded_at) AS refused_at
FROM contact_attempts JOIN consent_log USING (account_id, channel)
WHERE recorded_at <= started_at
GROUP BY attempt_id, account_id, rep_id, channel, started_at
HAVING NOT first(allowed ORDER BY recorded_at DESC, allowed)
