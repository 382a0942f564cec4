-- Each deal beside its account.
SELECT * FROM ${deal_rows} JOIN ${account_rows} ON account_id = lead_id
