SELECT sampled_at, pid, query_start FROM overdue_activity ORDER BY query_start DESC
