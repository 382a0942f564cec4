FROM ${crm_writeback}
