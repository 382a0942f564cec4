FROM ${lead_rows}
