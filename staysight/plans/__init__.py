"""Plans that combine operators: request resolution, many-window KPIs, documents and reports."""
