-- uses: billing_labelled work_order_activity
SELECT b.*, coalesce(w.attempts, 0)::BIGINT AS attempts, coalesce(w.contacts, 0)::BIGINT AS contacts,
       coalesce(w.commitments, 0)::BIGINT AS commitments, coalesce(w.amount, 0)::BIGINT AS amount,
       coalesce(w.agents, 0)::BIGINT AS agents
FROM billing_labelled b LEFT JOIN work_order_activity w USING (work_order, month)
