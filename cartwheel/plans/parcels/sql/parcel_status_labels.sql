-- The first rule that fits gives the label. The labels are the business's own.
WITH labelled AS (
    SELECT r.request_id, s.shipment_id, rule_table,
        CASE
            WHEN rule_table = 'snapshot' AND r.status = 'Canceled' THEN '01. Huỷ bởi đối tác'
            WHEN rule_table = 'snapshot' AND r.state = 'compensation' THEN '15. Chốt đền bù'
            WHEN s.status IN ('Active', 'Onway')
                THEN if(s.status = 'Active' AND shipment_type = 'Pickup', '04. Đang thu gom', '09. Đang giao')
            WHEN s.status = 'Completed' THEN '10. Giao TC (FINAL)'
            WHEN s.status = 'SendUnsuccessful' THEN '11. Giao KTC'
            WHEN s.status = 'Returned' THEN
                CASE
                    WHEN s.state = 'ToReturn' AND is_returnable = 1 THEN '13b. Xác nhận có thể hoàn'
                    WHEN s.state = 'ToReturn' AND r.state = 'NeedToReDeliver' THEN '12. Yêu cầu phát lại'
                    WHEN s.state = 'ToReturn' THEN '12. Nhập kho chờ phát lại'
                    WHEN s.state = 'ConfirmReturned' THEN '13. Đã hoàn shop (FINAL)'
                    WHEN shipment_type = 'Return' THEN '14. Đã hoàn shop (FINAL)'
                    WHEN s.state = 'Returning' THEN '14. Đang hoàn'
                    ELSE '14b. Đơn giao đang hoàn'
                END
            WHEN s.status = 'StorageToReturn' AND s.state = 'Returning' THEN '13. Nhập kho chờ hoàn lại'
            WHEN s.status = 'Returning' AND shipment_type = 'Return' THEN '14. Đang hoàn'
            WHEN s.status = 'ReturnUnsuccessful' AND shipment_type = 'Return' THEN '14. Hoàn KTC'
            WHEN service_type = 'FM' AND r.state = 'confirm_handed_over' THEN '08c. Xác nhận đã bàn giao SC (FINAL)'
            WHEN s.status = 'Pickuped' AND service_type = 'FM' AND r.state = 'handed_over' THEN '08b. Đã bàn giao SC'
            WHEN s.status = 'Pickuped' AND s.state IN ('StorageToDelivery', 'handed_over') THEN
                if(s.state = 'StorageToDelivery' AND service_type = 'FM' AND store_id IN (5326, 5327)
                       AND r.created_time < DATE '2020-09-28',
                   '08b. Đã bàn giao SC (FINAL)', '08. Nhập kho chờ giao - shop')
            WHEN rule_table = 'lifecycle' AND is_shipped = 1
                 AND (r.status = 'New' AND s.status IS NULL OR r.status = 'AddressUpdated' AND pickup_created = 0)
                THEN '08. Nhập kho chờ giao - hub'
            WHEN s.status = 'Pickuped' THEN '05. Thu gom TC'
            WHEN s.status = 'CanceledPickup' THEN '04. Đang thu gom - lại'
            WHEN s.status = 'PickupUnsuccessful' AND s.state = 'PickupFailed' AND pickup_created = 1
                THEN '07. Thu gom KTC - huỷ (FINAL)'
            WHEN s.status = 'PickupUnsuccessful' AND coalesce(shipment_type, 'Pickup') = 'Pickup' THEN '06. Thu gom KTC'
            WHEN r.status = 'New' AND s.status IS NULL AND is_shipped = 0 THEN '03. Chưa thu gom'
            WHEN r.status = 'AddressUpdated' THEN
                CASE
                    WHEN pickup_created = 0 THEN '03. Chưa thu gom'
                    WHEN service_type = 'FMRT' AND is_shipped = 0 THEN '14. Yêu cầu chuyển hoàn mới'
                    WHEN service_type = 'FMRT' AND is_shipped = 1 THEN '14. Nhập kho chờ hoàn'
                    ELSE '08. Nhập kho chờ giao - hub'
                END
            WHEN s.status = 'Canceled' THEN '02. Huỷ bởi '
            ELSE 'CHƯA THÔNG BÁO RIDER'
        END AS status_label
    FROM shipment_requests r LEFT JOIN shipments s USING (request_id), unnest(['snapshot', 'lifecycle']) t(rule_table)
)
SELECT *, coalesce(nullif(regexp_extract(status_label, '^\d+[a-z]?'), ''), '00') AS status_code,
       status_label LIKE '%(FINAL)' AS is_final
FROM labelled
