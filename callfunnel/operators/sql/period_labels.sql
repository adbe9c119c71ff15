-- uses: funnel_monthly
SELECT period,
       CASE WHEN period % 100 BETWEEN 1 AND 12 THEN
            list_extract(['ENE','FEB','MAR','ABR','MAY','JUN','JUL','AGO','SEP','OCT','NOV','DIC'], (period % 100)::INTEGER)
            || '-' || lpad(CAST((period // 100) % 100 AS VARCHAR), 2, '0') END AS label
FROM (SELECT DISTINCT period FROM funnel_monthly)
