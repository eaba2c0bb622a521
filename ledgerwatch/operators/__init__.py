"""DataFrame operators: edges, rules, events, reports and graph analytics."""
