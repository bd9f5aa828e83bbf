-- The audit message of the outer query's `file_name`, for the run "archive" at 2024-12-30 08:00.
SELECT json_object('version', 1, 'correlationId', '1', 'clientTimeZone', 'UTC', 'inputs', json_object(
    'orderId', '1', 'channelId', 'batch', 'customerId', '1', 'productType', file_name, 'productName', 'prepaid',
    'productDetail', 'daily load', 'purchaseTime', stamp, 'purchaseAmount', '1', 'purchaseExpiryDate', stamp,
    'accountBalance', '0', 'sourceSystemName', 'billing', 'createTimestamp', stamp, 'runTimeStamp', stamp,
    'runId', 'archive'
))::VARCHAR
FROM (SELECT '30-Dec-2024-08:00:00' AS stamp)
