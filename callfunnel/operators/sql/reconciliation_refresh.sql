-- uses: billing_reconciliation
SELECT work_order, product, month, portfolio, label, provisioned, invoiced, attempts, contacts,
       commitments, amount, agents, client_operations, client_amount
FROM billing_reconciliation
